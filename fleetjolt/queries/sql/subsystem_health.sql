-- uses: dtc_lookup
WITH earlier AS (
    SELECT *, coalesce(description, dtc_number) AS text FROM dtc_lookup WHERE phase = 'pre'
), per_subsystem AS (
    SELECT vin, crash_date, subsystem,
        min((text = '')::INT) AS ok, string_agg(text, chr(10) ORDER BY dtc_number, ecu) AS texts
    FROM earlier
    GROUP BY ALL
)
SELECT vin, crash_date,
    coalesce(max(ok) FILTER (subsystem = 'brake'), 1) AS prev_system_ok_brake,
    coalesce(max(ok) FILTER (subsystem = 'steer'), 1) AS prev_system_ok_steer,
    coalesce(max(ok) FILTER (subsystem = 'power'), 1) AS prev_system_ok_power,
    coalesce(max(texts) FILTER (subsystem = 'brake'), '') AS prev_dtc_discription_brake,
    coalesce(max(texts) FILTER (subsystem = 'steer'), '') AS prev_dtc_discription_steer,
    coalesce(max(texts) FILTER (subsystem = 'power'), '') AS prev_dtc_discription_power
FROM anchors LEFT JOIN per_subsystem USING (vin, crash_date)
GROUP BY ALL
