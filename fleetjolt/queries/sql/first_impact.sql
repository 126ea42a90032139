-- uses: incident_frames
SELECT vin, crash_date, t0, vid, warning_id, soft_version, ambtraw
FROM incident_frames
WHERE dt = 0
