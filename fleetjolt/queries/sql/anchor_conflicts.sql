-- uses: incident_frames
SELECT vin, crash_date, t0,
    impctevntsts_ts AS reported_ts, impctevntsts_ts - t0 AS gap_ms, impctevntsts_ts <> t0 AS conflict
FROM incident_frames
WHERE dt = 0
