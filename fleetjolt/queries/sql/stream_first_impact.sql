-- uses: keyed_rows
SELECT vin, crash_date, min(ts) AS t0, max(ts) AS last_impact_ts, count(DISTINCT ts) AS impact_frames
FROM keyed_rows
WHERE impctevntsts = 1
GROUP BY ALL
