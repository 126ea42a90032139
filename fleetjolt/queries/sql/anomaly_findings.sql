-- uses: safety_response, subsystem_health, tyre_findings
WITH failed AS (
    SELECT vin, crash_date,
        list_where(
            ['brake', 'steer', 'power', 'tyre'],
            [flag = 0 FOR flag IN [prev_system_ok_brake, prev_system_ok_steer, prev_system_ok_power, pre.all_ok]]
        ) AS failed_before,
        list_where(
            ['window_driver', 'window_pass', 'window_rearleft', 'window_rearright', 'hazard_lights',
             'insulation', 'high_voltage', 'front_motor', 'rear_motor', 'tyre'],
            [coalesce(flag = 0, false) FOR flag IN [
                window_driver, window_pass, window_rearleft, window_rearright, hazard_lights,
                insulation, high_voltage, front_motor, rear_motor, post.all_ok
            ]]
        ) AS failed_after
    FROM safety_response
    JOIN subsystem_health USING (vin, crash_date)
    JOIN (FROM tyre_findings WHERE phase = 'pre') pre USING (vin, crash_date)
    JOIN (FROM tyre_findings WHERE phase = 'post') post USING (vin, crash_date)
)
SELECT vin, crash_date,
    CASE WHEN failed_before = [] THEN 'no_anomaly' ELSE array_to_string(failed_before, ', ') END AS pre_findings,
    CASE WHEN failed_after = [] THEN 'no_anomaly' ELSE array_to_string(failed_after, ', ') END AS post_findings,
    len(failed_before || failed_after)::INT AS failed_checks
FROM failed
