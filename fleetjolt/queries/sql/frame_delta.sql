-- uses: incident_frames
SELECT vin, crash_date, ts, vehspd,
    coalesce(abs(vehspd - lag(vehspd) OVER (PARTITION BY vin, crash_date ORDER BY ts)), 0) AS speed_delta
FROM incident_frames
WHERE dt BETWEEN -600000 AND 0 AND vehspd IS NOT NULL
