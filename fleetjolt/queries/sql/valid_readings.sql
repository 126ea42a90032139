-- uses: keyed_rows
WITH signals AS (
    SELECT DISTINCT * EXCLUDE (vid, warning_id, ts, impctevntsts, impctevntsts_ts, dtc_code) FROM keyed_rows
), written AS (
    SELECT vin, crash_date,
        typeof(COLUMNS(* EXCLUDE (seq, vin, crash_date))) || ' ' || COLUMNS(* EXCLUDE (seq, vin, crash_date))
    FROM signals
), judged AS (
    SELECT vin, crash_date, signal_name,
        CASE WHEN reading IS NULL OR reading LIKE 'DOUBLE %nan' THEN 'missing'
             WHEN reading IN ('DOUBLE -10000.0', 'INTEGER -10000', 'VARCHAR -10000') THEN 'sentinel'
             ELSE 'valid' END AS kind
    FROM written UNPIVOT INCLUDE NULLS (reading FOR signal_name IN (COLUMNS(* EXCLUDE (vin, crash_date))))
)
SELECT vin, crash_date, signal_name,
    count(*) FILTER (kind = 'valid') AS valid_rows,
    count(*) FILTER (kind = 'missing') AS missing_rows,
    count(*) FILTER (kind = 'sentinel') AS sentinel_rows
FROM judged
GROUP BY ALL
