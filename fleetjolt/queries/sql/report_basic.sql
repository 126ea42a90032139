-- uses: first_impact, driving_style, impact_direction, most_frequent
WITH last_known AS (
    SELECT vin, crash_date,
        arg_max(COLUMNS('totodoacrt|vehicle_model|driving_|position|lonaccr|lataccr|accrsnsr'), ts)
    FROM incident_frames
    WHERE dt BETWEEN -10000 AND 0
    GROUP BY ALL
), switches AS (
    SELECT vin, crash_date,
        max(top_state) FILTER (signal_name = 'expipvswitch') AS basic_expipv_switch_status,
        max(top_state) FILTER (signal_name = 'appauthstatus') AS basic_appauth_status
    FROM most_frequent
    GROUP BY ALL
)
SELECT vin, crash_date, totodoacrt AS basic_totodoacrt, vehicle_model AS basic_vehicle_model,
    driving_mode AS basic_drive_mode, style AS basic_driving_style, driving_duration AS basic_driving_duration,
    replace(strftime(epoch_ms(t0) + INTERVAL 8 HOUR, '%Y-%m-%dT%H:%M:%S.%f+08:00'), '.000000', '')
        AS basic_crash_time,
    "position" AS basic_crash_location, lonaccr AS basic_crash_lonaccr, lataccr AS basic_crash_lataccr,
    accrsnsrazre AS basic_crash_accrsnsrazre, accrsnsrazfrntle AS basic_crash_accrsnsrazfrntle,
    accrsnsrazfrntri AS basic_crash_accrsnsrazfrntri, direction AS post_impact_doa, soft_version AS basic_swrt,
    basic_expipv_switch_status, basic_appauth_status, -1 AS basic_ecall_status
FROM first_impact
JOIN last_known USING (vin, crash_date)
JOIN switches USING (vin, crash_date)
JOIN driving_style USING (vin, crash_date)
JOIN impact_direction USING (vin, crash_date)
