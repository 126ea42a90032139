-- uses: incident_frames
SELECT vin, crash_date, t0, count(*) AS frames, min(dt) AS first_dt, max(dt) AS last_dt,
    max(gap) AS longest_gap_ms,
    min(dt) <= -10000 AND count(*) FILTER (gap > 10000 AND dt > -10000 AND dt <= 0) = 0 AS covers_approach,
    min(dt) <= -3500 AND max(dt) >= 10000
        AND count(*) FILTER (gap > 10000 AND dt > -3500 AND dt - gap < 10000) = 0 AS covers_response
FROM (
    SELECT *, ts - lag(ts) OVER (PARTITION BY vin, crash_date ORDER BY ts) AS gap
    FROM incident_frames
    WHERE dt BETWEEN -600000 AND 60000
)
GROUP BY ALL
