-- uses: incident_frames
WITH settled AS (
    FROM incident_frames
    JOIN (VALUES ('pre', -10000, -900), ('post', -3500, 10000)) phases(phase, first_dt, last_dt)
        ON dt BETWEEN first_dt AND last_dt
    QUALIFY row_number() OVER (PARTITION BY vin, crash_date, phase ORDER BY ts DESC) > 3
), pressures AS (
    FROM settled UNPIVOT (kpa FOR wheel IN (
        frntletyrepval AS 'FL', frntrityrepval AS 'FR', reletyrepval AS 'RL', rerityrepval AS 'RR'
    ))
), tyres AS (
    SELECT *, unnest(['FL', 'FR', 'RL', 'RR']) AS wheel
    FROM (SELECT vin, crash_date, unnest(['pre', 'post']) AS phase FROM anchors)
)
SELECT vin, crash_date, phase, wheel, min(kpa) AS min_kpa, max(kpa) AS max_kpa,
    CASE WHEN count(*) FILTER (kpa BETWEEN 228 AND 440) = 0 THEN 'signal_lost'
         WHEN min_kpa < 228 AND max_kpa > 440 THEN 'low_and_high'
         WHEN min_kpa < 228 THEN 'low'
         WHEN max_kpa > 440 THEN 'high'
         ELSE 'ok' END AS status
FROM tyres LEFT JOIN pressures USING (vin, crash_date, phase, wheel)
GROUP BY vin, crash_date, phase, wheel
