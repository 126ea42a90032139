-- uses: incident_frames
SELECT vin, crash_date,
    CASE bool_or(drvrocupcysts = 0) WHEN true THEN 'left' WHEN false THEN 'not_seen_leaving' ELSE 'unknown' END
        AS status,
    min(dt) FILTER (drvrocupcysts = 0) / 1000 AS left_after_s
FROM incident_frames
WHERE dt BETWEEN 0 AND 60000
GROUP BY ALL
