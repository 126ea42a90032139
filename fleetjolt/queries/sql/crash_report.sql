-- uses: report_narrative, report_environment, report_pre_impact, report_post_impact, upsert_category
WITH sections AS (
    FROM first_impact
    JOIN report_basic USING (vin, crash_date)
    JOIN report_environment USING (vin, crash_date)
    JOIN report_pre_impact USING (vin, crash_date)
    JOIN report_post_impact USING (vin, crash_date)
    JOIN report_narrative USING (vin, crash_date)
    WHERE vid IS NOT NULL AND warning_id IS NOT NULL
)
SELECT crash_date, vin, vid, warning_id AS warningid, warning_id AS reportid, t0 AS ts, 1 AS impctevntsts,
    try_cast(basic_totodoacrt::VARCHAR AS DECIMAL(18, 4)) AS basic_totodoacrt,
    basic_vehicle_model, basic_drive_mode, basic_driving_style,
    try_cast(basic_driving_duration::VARCHAR AS DECIMAL(18, 4)) AS basic_driving_duration,
    basic_crash_time, basic_crash_location,
    try_cast(COLUMNS('^basic_crash_.*accr')::VARCHAR AS DECIMAL(18, 4)),
    env_weather, try_cast(COLUMNS('^env_(ambrawt|wet|wind|visibility)')::VARCHAR AS DECIMAL(18, 4))::VARCHAR,
    try_cast(COLUMNS('^prev_(max|min|vehspd|pinion|l..accr)|^prev_.*(perct|rat)$')::VARCHAR AS DECIMAL(18, 4)),
    prev_dtc_list, prev_failure_tire_list, COLUMNS('^prev_system_ok_'),
    try_cast(COLUMNS('^post_win_open_perct_[a-z]+$')::VARCHAR AS DECIMAL(18, 4)),
    post_on_stsofindcr, post_frntmotmodsts, post_remotmodsts,
    try_cast(post_hvbattinsulrn::VARCHAR AS DECIMAL(18, 4)) AS post_hvbattinsulrn,
    post_vcuhvst, post_system_ok_tire, post_dtc_list, post_failure_tire_list, post_impact_doa,
    coalesce((SELECT joined FROM scan_text_list WHERE list_name = 'recipients_pro'), 'report_owner') AS user_list,
    'Automated crash analysis VIN-' || right(vin, 6) AS card_title, 1 AS business_type,
    (SELECT level FROM upsert_category WHERE db_result = 'fleet_pro.stored_reports' AND action <> 'kept') AS level,
    basic_swrt, prev_vehicle_status, try_cast(COLUMNS('^prev_.*_crash$')::VARCHAR AS DECIMAL(18, 4)), post_summary,
    COLUMNS('^post_win_.*_ok$'), COLUMNS('^prev_dtc_discription_'), post_hvbattinsulrn_ok,
    COLUMNS('^basic_.*_status$'), prev_fcw_status, prev_aeb_status, COLUMNS('^figure_')
FROM sections
