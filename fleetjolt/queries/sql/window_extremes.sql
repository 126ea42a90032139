-- uses: incident_frames
SELECT vin, crash_date, signal_name,
    count(reading) AS readings, min(reading) AS min_value, max(reading) AS max_value
FROM (FROM incident_frames WHERE dt BETWEEN -3000 AND 3000)
UNPIVOT INCLUDE NULLS (reading FOR signal_name IN (hvbattinsulrn, stsofindcr, vehspd, lonaccr, lataccr))
GROUP BY ALL
