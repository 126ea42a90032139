-- uses: assistance_activity, driver_state
SELECT CASE WHEN figure_noa_start IS NOT NULL THEN 'noa' WHEN figure_lcc_start IS NOT NULL THEN 'lcc'
            WHEN figure_acc_start IS NOT NULL THEN 'acc' ELSE 'none' END AS assistance,
    coalesce(pedals, 'unknown') AS pedals, count(*) AS incidents,
    count(*) FILTER (prev_fcw_status = 1) AS warned, count(*) FILTER (prev_aeb_status = 1) AS auto_braked,
    avg(abs(prev_vehspd)) AS mean_speed, median(abs(prev_vehspd)) AS median_speed
FROM assistance_activity JOIN driver_state USING (vin, crash_date) JOIN signed_peak USING (vin, crash_date)
GROUP BY 1, 2
