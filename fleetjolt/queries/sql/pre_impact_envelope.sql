-- uses: incident_frames
SELECT vin, crash_date, max(abs(vehspd)) AS prev_max_speed,
    max(lonaccr) AS prev_max_lonaccr, min(lonaccr) AS prev_min_lonaccr,
    max(lataccr) AS prev_max_lataccr, min(lataccr) AS prev_min_lataccr
FROM anchors LEFT JOIN (FROM incident_frames WHERE dt BETWEEN -10000 AND -900) USING (vin, crash_date)
GROUP BY ALL
