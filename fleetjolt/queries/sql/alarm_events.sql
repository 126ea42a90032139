SELECT DISTINCT warning_id, upper(vin) AS vin, alarm_ts,
    strftime(epoch_ms(alarm_ts) + INTERVAL 8 HOUR, '%Y%m%d')::INT AS crash_date
FROM crash_alarms
WHERE vin IS NOT NULL AND alarm_ts IS NOT NULL
