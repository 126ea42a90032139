-- uses: keyed_rows
SELECT vin, crash_date, min(ts) AS t0
FROM keyed_rows
WHERE impctevntsts = 1
GROUP BY ALL
