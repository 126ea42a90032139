SELECT DISTINCT request_id, upper(vin) AS vin, crash_date, dev_pre_pro,
    vin IS NOT NULL AND crash_date IS NOT NULL AND dev_pre_pro IS NOT NULL AS is_complete
FROM analysis_requests
