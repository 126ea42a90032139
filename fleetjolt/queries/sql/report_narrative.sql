-- uses: report_basic, driver_state, anomaly_findings, door_status_groups, driver_exit
WITH stored AS (
    SELECT vin, crash_date, basic_drive_mode, basic_driving_style,
        try_cast(COLUMNS('^prev_|basic_crash_l..accr')::VARCHAR AS DECIMAL(36, 4))
    FROM report_basic JOIN signed_peak USING (vin, crash_date)
), facts AS (
    SELECT vin, crash_date, basic_drive_mode AS drive_mode, belt, basic_driving_style AS style, motion,
        round(prev_vehspd) AS speed_text, round(prev_vcuaccrpedlrat) AS accelerator_text,
        round(prev_brkpedlperct) AS brake_text,
        round(basic_crash_lonaccr, 2) AS lon_text, round(basic_crash_lataccr, 2) AS lat_text, pedals
    FROM stored JOIN driver_state USING (vin, crash_date)
), texts AS (
    SELECT vin, crash_date, coalesce(COLUMNS(* EXCLUDE (vin, crash_date))::VARCHAR, 'unknown') FROM facts
), door_texts AS (
    SELECT vin, crash_date,
        string_agg(concat(doors, ' ', status, ' after ' || opened_after_s || ' s'), '; ' ORDER BY group_no) AS doors
    FROM door_status_groups
    GROUP BY ALL
)
SELECT texts.*, concat(
    'Vehicle ', vin, ' crashed on ', crash_date, '. Drive mode: ', drive_mode, '; seat belt: ', belt,
    '; driving style: ', style, '. Motion before the impact: ', motion, ' at ', speed_text,
    ' km/h, with the accelerator at up to ', accelerator_text, ' % and the brake at up to ', brake_text,
    ' %. Acceleration at the impact: ', lon_text, ' g lengthwise and ', lat_text,
    ' g sideways. Pedals pressed: ', pedals, '. Findings before the impact: ', pre_findings,
    '. Findings after the impact: ', post_findings, '. Doors: ', doors,
    '. Person at the wheel: ', status, ' after ' || left_after_s || ' s', '.'
) AS post_summary
FROM texts
JOIN anomaly_findings USING (vin, crash_date)
JOIN door_texts USING (vin, crash_date)
JOIN driver_exit USING (vin, crash_date)
