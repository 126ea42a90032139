-- uses: keyed_rows
WITH impacts AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY vin, crash_date ORDER BY ts) AS quiet_ms
    FROM (SELECT DISTINCT vin, crash_date, ts FROM keyed_rows WHERE impctevntsts = 1)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (quiet_ms > 60000) OVER (PARTITION BY vin, crash_date ORDER BY ts) AS episode
    FROM impacts
)
SELECT vin, crash_date, episode::INT AS episode_no, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS impact_frames
FROM numbered
GROUP BY ALL
