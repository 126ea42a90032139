-- uses: incident_frames
SELECT vin, crash_date, signal_name,
    coalesce(string_agg(reading, ', ' ORDER BY ts), '') AS trace, max((reading = 9)::INT) AS discharged
FROM (FROM incident_frames WHERE dt BETWEEN -3000 AND 3000)
UNPIVOT INCLUDE NULLS (reading FOR signal_name IN (frntmotmodsts, remotmodsts))
GROUP BY ALL
