-- uses: incident_frames
SELECT vin, crash_date, door,
    CASE WHEN bool_and(reading = 2) THEN 'stayed_closed'
         WHEN bool_or(reading = 0) THEN 'possibly_damaged'
         WHEN bool_or(reading = 1) THEN 'opened'
         ELSE 'unknown' END AS status,
    CASE WHEN status = 'opened' THEN min(dt) FILTER (reading = 1) / 1000 END AS opened_after_s
FROM (FROM incident_frames WHERE dt BETWEEN 0 AND 60000)
UNPIVOT INCLUDE NULLS (reading FOR door IN (
    doordrvrsts AS 'driver', doorpasssts AS 'passenger', doorlerests AS 'rear_left', doorrirests AS 'rear_right'
))
GROUP BY vin, crash_date, door
