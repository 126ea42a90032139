-- uses: nth_latest_valid, signed_peak
SELECT vin, crash_date,
    ['neither', 'brake_only', 'accelerator_only', 'both'][
        1 + (prev_brkpedlperct_crash > 0.01)::INT + 2 * (prev_vcuaccrpedlrat_crash > 0.01)::INT
    ] AS pedals,
    CASE WHEN belt_state = 0 THEN 'worn' WHEN belt_state <> 0 THEN 'not_worn' END AS belt,
    CASE WHEN prev_vehspd < 1 THEN 'stationary'
         WHEN prev_vehspd >= 1 THEN CASE prev_vcuactgearlvr
            WHEN 3 THEN 'forward' WHEN 2 THEN 'neutral_coasting' WHEN 1 THEN 'reversing' ELSE 'unknown' END
    END AS motion
FROM nth_latest_valid JOIN signed_peak USING (vin, crash_date)
