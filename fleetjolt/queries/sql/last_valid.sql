-- uses: alarm_events, merge_frames
SELECT a.warning_id, a.vin, alarm_ts,
    arg_max(vehspd, ts) AS last_speed,
    min(alarm_ts - ts) FILTER (vehspd IS NOT NULL) AS speed_age_ms,
    arg_max(totodoacrt, ts) AS last_odometer,
    arg_max("position", ts) AS last_position
FROM alarm_events a
LEFT JOIN merge_frames f
    ON f.vin = a.vin AND f.crash_date = a.crash_date AND ts BETWEEN alarm_ts - 10000 AND alarm_ts
GROUP BY ALL
