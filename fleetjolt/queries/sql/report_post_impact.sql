-- uses: safety_response, dtc_detail_json, tyre_findings
SELECT vin, crash_date, COLUMNS('post_win_open_perct_'), hazard_lights AS post_on_stsofindcr,
    front_motor AS post_frntmotmodsts, rear_motor AS post_remotmodsts, post_hvbattinsulrn,
    high_voltage AS post_vcuhvst, all_ok AS post_system_ok_tire, post_dtc_list, failures AS post_failure_tire_list,
    window_driver AS post_win_open_perct_driver_ok, window_pass AS post_win_open_perct_pass_ok,
    window_rearleft AS post_win_open_perct_rearleft_ok, window_rearright AS post_win_open_perct_rearright_ok,
    insulation AS post_hvbattinsulrn_ok
FROM safety_response
JOIN dtc_detail_json USING (vin, crash_date)
JOIN (FROM tyre_findings WHERE phase = 'post') USING (vin, crash_date)
