-- uses: incident_frames
FROM (
    SELECT vin, crash_date, ts, dt, doordrvrsts, doorpasssts, doorlerests, doorrirests, drvrocupcysts
    FROM incident_frames
    WHERE dt BETWEEN 0 AND 60000
)
WHERE COLUMNS(*) IS NOT NULL
