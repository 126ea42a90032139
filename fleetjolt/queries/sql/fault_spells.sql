-- uses: fault_readouts, anchors
WITH numbered AS (
    SELECT *, row_number() OVER by_time AS readout_no, lead(ts) OVER by_time AS next_ts
    FROM fault_readouts
    WINDOW by_time AS (PARTITION BY vin, crash_date ORDER BY ts)
), shown AS (
    SELECT *, readout_no - row_number() OVER (PARTITION BY vin, crash_date, dtc_number ORDER BY ts) AS absences
    FROM (SELECT *, unnest(codes) AS dtc_number FROM numbered)
)
SELECT vin, crash_date, dtc_number,
    (row_number() OVER (PARTITION BY vin, crash_date, dtc_number ORDER BY absences))::INT AS spell,
    min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readouts, arg_max_null(next_ts, ts) AS cleared_ts,
    t0 - min(ts) AS lead_ms
FROM shown LEFT JOIN anchors USING (vin, crash_date)
GROUP BY vin, crash_date, dtc_number, absences, t0
