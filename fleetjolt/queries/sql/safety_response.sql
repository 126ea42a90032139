-- uses: incident_frames
SELECT vin, crash_date,
    arg_max(drvrwinperctposn, ts) AS post_win_open_perct_driver,
    arg_max(passwinperctposn, ts) AS post_win_open_perct_pass,
    arg_max(relewinperctposn, ts) AS post_win_open_perct_rearleft,
    arg_max(reriwinperctposn, ts) AS post_win_open_perct_rearright,
    min(hvbattinsulrn) FILTER (abs(dt) <= 3000) AS post_hvbattinsulrn,
    (post_win_open_perct_driver >= 20)::INT AS window_driver,
    (post_win_open_perct_pass >= 20)::INT AS window_pass,
    (post_win_open_perct_rearleft >= 20)::INT AS window_rearleft,
    (post_win_open_perct_rearright >= 20)::INT AS window_rearright,
    (max(stsofindcr) FILTER (abs(dt) <= 3000) = 3)::INT AS hazard_lights,
    (post_hvbattinsulrn >= 450)::INT AS insulation,
    (arg_max(vcuhvst, ts) IN (0, 3))::INT AS high_voltage,
    max((frntmotmodsts = 9)::INT) FILTER (abs(dt) <= 3000) AS front_motor,
    max((remotmodsts = 9)::INT) FILTER (abs(dt) <= 3000) AS rear_motor
FROM incident_frames
WHERE dt BETWEEN -3500 AND 10000
GROUP BY vin, crash_date
