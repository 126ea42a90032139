-- uses: dtc_union, incident_frames
WITH models AS (
    SELECT vin, crash_date, arg_max(vehicle_model, ts) AS vehicle_model
    FROM incident_frames
    WHERE dt BETWEEN -10000 AND 0
    GROUP BY ALL
), entries AS (
    SELECT id, configuration_level AS vehicle_model, dtc_number, dtc_description_ch, dtc_level
    FROM dtc_mapping
    QUALIFY id = max(id) OVER (PARTITION BY configuration_level, dtc_number)
)
SELECT vin, crash_date, phase, dtc_number, ecu, vehicle_model,
    id IS NOT NULL AS known, dtc_description_ch AS description, dtc_level,
    CASE WHEN ecu IN ('BCP', 'BCS') THEN 'brake'
         WHEN ecu IN ('EPS', 'EPS2') THEN 'steer'
         WHEN ecu IN ('FEDS', 'REDS', 'REDS2') THEN 'power'
         WHEN ecu <> '' THEN 'other' END AS subsystem
FROM dtc_union JOIN models USING (vin, crash_date) LEFT JOIN entries USING (vehicle_model, dtc_number)
