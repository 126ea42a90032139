-- uses: impact_direction, door_outcome, tyre_health
WITH components AS (
    SELECT vin, crash_date, door AS component,
        status <> 'unknown' AS is_judged, status = 'possibly_damaged' AS is_damaged
    FROM door_outcome
    UNION ALL
    SELECT vin, crash_date, wheel, bool_or(phase = 'pre' AND status = 'ok'), bool_or(phase = 'post' AND min_kpa < 228)
    FROM tyre_health
    GROUP BY ALL
)
SELECT direction, component, count(*) FILTER (is_judged) AS judged,
    count(*) FILTER (is_judged AND is_damaged) AS damaged, damaged / nullif(judged, 0) AS damage_rate
FROM components JOIN impact_direction USING (vin, crash_date)
GROUP BY direction, component
