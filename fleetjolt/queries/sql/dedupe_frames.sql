-- uses: keyed_rows
SELECT *
FROM keyed_rows
QUALIFY row_number() OVER (PARTITION BY vin, crash_date, ts ORDER BY seq) = 1
