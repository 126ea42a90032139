-- uses: alarm_events, crash_report
SELECT vin, crash_date, alarms,
    CASE WHEN t0 IS NULL THEN 'no_data' WHEN ts IS NULL THEN 'unreportable' ELSE 'reported' END AS outcome,
    warningid || '_dev' AS reportid, ts, basic_crash_location, basic_driving_style, post_impact_doa, prev_vehspd,
    prev_system_ok_brake, post_vcuhvst, post_system_ok_tire, post_summary
FROM (SELECT vin, crash_date, count(DISTINCT warning_id) AS alarms FROM alarm_events GROUP BY ALL)
LEFT JOIN anchors USING (vin, crash_date)
LEFT JOIN crash_report USING (vin, crash_date)
