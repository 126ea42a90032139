SELECT * REPLACE (upper(vin) AS vin)
FROM telemetry
WHERE vin IS NOT NULL AND crash_date IS NOT NULL AND ts IS NOT NULL
