-- uses: dtc_union, fault_readouts, report_basic
WITH onsets AS (
    SELECT vin, crash_date, dtc_number, min(ts) AS onset_ts
    FROM dtc_union JOIN anchors USING (vin, crash_date) JOIN fault_readouts USING (vin, crash_date)
    WHERE list_contains(codes, dtc_number) AND ts - t0 BETWEEN -600000 AND 60000
    GROUP BY ALL
), entries AS (
    SELECT configuration_level AS basic_vehicle_model, dtc_number, id AS entry_id, dtc_root_cause AS root_cause,
        intelligent_analysis AS advice, signal
    FROM dtc_dictionary
    WHERE del_flag = 0
    QUALIFY id = max(id) OVER (PARTITION BY configuration_level, dtc_number)
), named AS (
    SELECT DISTINCT entry_id, lower(trim(written, ' ')) AS signal_name
    FROM (SELECT entry_id, unnest(string_split(signal, ',')) AS written FROM entries)
    WHERE trim(written, ' ') <> ''
), asked AS (
    SELECT vin, crash_date, dtc_number, signal_name, onset_ts, entry_id, root_cause, advice
    FROM onsets JOIN report_basic USING (vin, crash_date)
    LEFT JOIN entries USING (basic_vehicle_model, dtc_number) LEFT JOIN named USING (entry_id)
), readings AS (
    FROM (
        SELECT * EXCLUDE (source_rows, vid, warning_id, impctevntsts, impctevntsts_ts,
                          soft_version, vehicle_model, driving_mode, "position")
        FROM merge_frames
    ) UNPIVOT (reading FOR signal_name IN (COLUMNS(* EXCLUDE (vin, crash_date, ts))))
)
SELECT asked.*, arg_max(reading, ts) AS reading, max(ts) AS reading_ts
FROM asked LEFT JOIN readings r ON r.vin = asked.vin AND r.crash_date = asked.crash_date
    AND r.signal_name = asked.signal_name AND ts BETWEEN onset_ts - 10000 AND onset_ts
GROUP BY ALL
