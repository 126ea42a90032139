-- uses: report_basic, safety_response
SELECT coalesce(basic_vehicle_model, 'unknown') AS vehicle_model, coalesce(basic_swrt, 'unknown') AS soft_version,
    check_name, count(*) AS incidents, count(passed) AS judged, count(*) FILTER (passed = 0) AS failed,
    avg(1 - passed) AS failure_rate
FROM (FROM safety_response JOIN report_basic USING (vin, crash_date))
UNPIVOT INCLUDE NULLS (passed FOR check_name IN (
    window_driver, window_pass, window_rearleft, window_rearright,
    hazard_lights, insulation, high_voltage, front_motor, rear_motor
))
GROUP BY ALL
