-- uses: first_impact, incident_city
WITH hourly AS (
    SELECT city, date_trunc('hour', fetched_at) AS clock_hour, arg_max(reply, fetch_id) AS reply
    FROM (SELECT *, try_cast(body AS JSON) AS reply FROM weather_responses)
    WHERE json_type(reply, '$.cod') <> 'VARCHAR' AND try_cast(reply ->> '$.cod' AS DOUBLE) = 200
    GROUP BY ALL
)
SELECT vin, crash_date, city, ambtraw AS env_ambrawt,
    reply ->> '$.weather[0].description' AS env_weather,
    try_cast(reply ->> '$.main.humidity' AS DOUBLE) AS env_wet,
    try_cast(reply ->> '$.wind.speed' AS DOUBLE) AS env_wind_speed,
    try_cast(reply ->> '$.visibility' AS DOUBLE) AS env_visibility
FROM (SELECT *, date_trunc('hour', epoch_ms(t0)) AS clock_hour FROM first_impact)
JOIN incident_city USING (vin, crash_date)
LEFT JOIN hourly USING (city, clock_hour)
