-- uses: anchors
SELECT keyed_rows.*, t0, ts - t0 AS dt
FROM keyed_rows JOIN anchors USING (vin, crash_date)
WHERE ts BETWEEN t0 - 600000 AND t0 + 60000
