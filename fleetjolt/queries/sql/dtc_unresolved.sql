-- uses: dtc_lookup
SELECT vin, crash_date, phase, vehicle_model,
    count(DISTINCT dtc_number) AS missing_count,
    string_agg(DISTINCT dtc_number, ', ' ORDER BY dtc_number) AS missing_codes
FROM dtc_lookup
WHERE NOT known
GROUP BY ALL
