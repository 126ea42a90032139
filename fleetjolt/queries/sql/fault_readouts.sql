-- uses: keyed_rows
SELECT vin, crash_date, ts, list_distinct(flatten(list(json_keys(faults)))) AS codes
FROM (SELECT *, try_cast(dtc_code AS JSON) AS faults FROM keyed_rows)
WHERE json_type(faults) = 'OBJECT'
GROUP BY ALL
