WITH records AS (
    SELECT seq, upper(vin) AS vin, crash_date, ts, impctevntsts, count(*) AS copies,
        vin IS NOT NULL AND crash_date IS NOT NULL AND ts IS NOT NULL AS is_stored
    FROM telemetry
    GROUP BY ALL
)
SELECT vin, crash_date, sum(copies)::BIGINT AS received_rows, sum(copies - 1)::BIGINT AS repeated_rows,
    count(*) FILTER (NOT is_stored) AS quarantined_rows, count(*) FILTER (is_stored) AS stored_rows,
    count(DISTINCT ts) FILTER (is_stored) AS frames, count(*) FILTER (is_stored AND impctevntsts = 1) AS impact_rows,
    min(ts) FILTER (is_stored) AS first_ts, max(ts) FILTER (is_stored) AS last_ts,
    max(seq) FILTER (is_stored) AS last_seq
FROM records
GROUP BY ALL
