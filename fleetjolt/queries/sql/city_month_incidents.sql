-- uses: report_environment, driving_style, pre_impact_envelope
SELECT coalesce(city, 'unknown') AS city, floor(crash_date / 100)::INT AS crash_month,
    count(*) AS incidents, count(DISTINCT vin) AS vehicles, count(*) FILTER (style = 'aggressive') AS aggressive,
    count(env_visibility) AS with_visibility, avg(env_visibility) AS mean_visibility,
    max(prev_max_speed) AS top_speed
FROM report_environment JOIN driving_style USING (vin, crash_date) JOIN pre_impact_envelope USING (vin, crash_date)
GROUP BY 1, 2
