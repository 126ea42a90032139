-- uses: alarm_events, anchors
SELECT *, right(vin, 6) AS vin_tail
FROM alarm_events ANTI JOIN anchors USING (vin, crash_date)
