-- uses: incident_frames
WITH counted AS (
    SELECT vin, crash_date, signal_name, reading, count(reading) AS frames
    FROM (FROM incident_frames WHERE dt BETWEEN -10000 AND 0)
    UNPIVOT INCLUDE NULLS (reading FOR signal_name IN (expipvswitch, appauthstatus))
    GROUP BY ALL
)
SELECT vin, crash_date, signal_name,
    coalesce(first(reading ORDER BY frames DESC, reading), -1) AS top_state,
    max(frames) AS top_readings,
    sum(frames)::BIGINT AS readings
FROM counted
GROUP BY ALL
