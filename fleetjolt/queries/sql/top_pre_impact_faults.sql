-- uses: dtc_lookup
WITH counted AS (
    SELECT vehicle_model, dtc_number, description, count(DISTINCT (vin, crash_date)) AS incidents
    FROM dtc_lookup
    WHERE phase = 'pre' AND vehicle_model IS NOT NULL AND subsystem <> 'other'
    GROUP BY ALL
)
SELECT vehicle_model,
    (row_number() OVER (PARTITION BY vehicle_model ORDER BY incidents DESC, dtc_number))::INT AS fault_rank,
    dtc_number, description, incidents
FROM counted
QUALIFY fault_rank <= 10
