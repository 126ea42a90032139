-- uses: alarm_events, keyed_rows
SELECT DISTINCT alarm_events.warning_id, vin, alarm_ts, seq, crash_date, ts - alarm_ts AS dt,
    impctevntsts, vehspd, lonaccr, lataccr
FROM alarm_events JOIN keyed_rows USING (vin, crash_date)
WHERE ts - alarm_ts BETWEEN -600000 AND 60000
