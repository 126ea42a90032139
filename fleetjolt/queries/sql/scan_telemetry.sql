SELECT * REPLACE (upper(vin) AS vin)
FROM telemetry t
WHERE EXISTS (FROM analysis_requests r WHERE upper(r.vin) = upper(t.vin) AND r.crash_date = t.crash_date)
