-- uses: incident_frames
SELECT vin, crash_date, location,
    CASE WHEN location NOT LIKE '%-%' THEN location
         WHEN split_part(location, '-', 1) LIKE '%市' THEN split_part(location, '-', 1)
         WHEN location IS NOT NULL THEN split_part(location, '-', 2) END AS city
FROM (
    SELECT vin, crash_date, arg_max("position", ts) AS location
    FROM incident_frames
    WHERE dt BETWEEN -10000 AND 0
    GROUP BY ALL
)
