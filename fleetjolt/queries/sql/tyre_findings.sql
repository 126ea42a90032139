-- uses: tyre_health
SELECT vin, crash_date, phase, min((status = 'ok')::INT) AS all_ok,
    coalesce(string_agg(
        concat(wheel, ' ', status,
            CASE WHEN min_kpa < 228 THEN ' down to ' || min_kpa || ' kPa' END,
            CASE WHEN max_kpa > 440 THEN ' up to ' || max_kpa || ' kPa' END),
        '; ' ORDER BY wheel
    ) FILTER (status <> 'ok'), '') AS failures
FROM tyre_health
GROUP BY ALL
