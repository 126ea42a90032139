SELECT configuration_level, dtc_number, count(*) OVER same_code AS entries, ecu, dtc_level, dtc_description_ch
FROM dtc_mapping
WHERE configuration_level IN (SELECT vehicle_model FROM telemetry WHERE vehicle_model <> '-10000')
    AND dtc_number IN (SELECT unnest(dtc_numbers) FROM dtc_responses)
WINDOW same_code AS (PARTITION BY configuration_level, dtc_number)
QUALIFY id = max(id) OVER same_code
