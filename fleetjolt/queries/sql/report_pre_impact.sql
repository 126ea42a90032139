-- uses: pre_impact_envelope, driver_state, assistance_activity, subsystem_health, dtc_detail_json, tyre_findings
SELECT vin, crash_date, prev_max_speed, prev_max_lonaccr, prev_min_lonaccr, prev_max_lataccr, prev_min_lataccr,
    prev_vehspd, prev_brkpedlperct, prev_vcuaccrpedlrat, prev_pinionsteeragl, prev_pinionsteeraglspd,
    prev_lonaccr, prev_lataccr, prev_dtc_list, failures AS prev_failure_tire_list,
    prev_system_ok_brake, prev_system_ok_steer, prev_system_ok_power, all_ok AS prev_system_ok_tire,
    motion AS prev_vehicle_status, prev_brkpedlperct_crash, prev_vcuaccrpedlrat_crash,
    COLUMNS('prev_dtc_discription_'), prev_fcw_status, prev_aeb_status, COLUMNS('figure_')
FROM pre_impact_envelope
JOIN signed_peak USING (vin, crash_date)
JOIN nth_latest_valid USING (vin, crash_date)
JOIN driver_state USING (vin, crash_date)
JOIN assistance_activity USING (vin, crash_date)
JOIN subsystem_health USING (vin, crash_date)
JOIN dtc_detail_json USING (vin, crash_date)
JOIN (FROM tyre_findings WHERE phase = 'pre') USING (vin, crash_date)
