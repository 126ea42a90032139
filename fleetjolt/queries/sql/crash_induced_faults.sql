-- uses: dtc_union, impact_direction
WITH new_codes AS (
    SELECT vin, crash_date, dtc_number FROM dtc_union WHERE phase = 'post'
    EXCEPT
    SELECT vin, crash_date, dtc_number FROM dtc_union WHERE phase = 'pre'
)
SELECT direction, dtc_number, count(*) AS incidents, direction_incidents,
    count(*) / direction_incidents AS incident_share
FROM (SELECT *, count(*) OVER (PARTITION BY direction) AS direction_incidents FROM impact_direction)
JOIN new_codes USING (vin, crash_date)
GROUP BY direction, dtc_number, direction_incidents
