-- uses: keyed_rows
WITH tokens AS (
    SELECT DISTINCT vin, crash_date, ts, unnest(string_split(dtc_code, '/')) AS token
    FROM keyed_rows
    WHERE dtc_code NOT LIKE '{%'
)
SELECT vin, crash_date, ts,
    coalesce(string_agg(token, '/' ORDER BY token), '') AS codes,
    count(token)::INT AS code_count
FROM (SELECT DISTINCT vin, crash_date, ts FROM keyed_rows)
LEFT JOIN (FROM tokens WHERE token <> '') USING (vin, crash_date, ts)
GROUP BY ALL
