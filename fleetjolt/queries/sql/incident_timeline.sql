-- uses: incident_frames
WITH shown AS (
    SELECT list(DISTINCT lower(trim(line_text, ''''))) AS names
    FROM config_lines
    WHERE list_name = 'signals_shown'
), charted AS (
    SELECT * EXCLUDE (source_rows, vid, warning_id, impctevntsts_ts, t0,
                      soft_version, vehicle_model, driving_mode, "position")
    FROM incident_frames
    WHERE dt BETWEEN -10000 AND 10000
), numbered AS (
    SELECT vin, crash_date, ts, dt, row_number() OVER (PARTITION BY vin, crash_date ORDER BY ts) AS frame_no
    FROM charted
), readings AS (
    FROM charted UNPIVOT (reading FOR signal_name IN (COLUMNS(* EXCLUDE (vin, crash_date, ts, dt))))
)
SELECT vin, crash_date, ts, signal_name, dt, frame_no::INT AS frame_no, reading
FROM (SELECT *, unnest((FROM shown)) AS signal_name FROM numbered)
LEFT JOIN readings USING (vin, crash_date, ts, dt, signal_name)
