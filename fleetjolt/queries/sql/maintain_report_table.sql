-- uses: evolve_report_schema, publish_variants, crash_report
WITH supplied AS (
    SELECT vin, crash_date, variant.reportid, ts, request_id, is_update, variant.card_title, basic_swrt,
        basic_driving_style, post_impact_doa, prev_vehspd, prev_system_ok_brake, post_vcuhvst, post_system_ok_tire,
        post_summary
    FROM publish_variants variant JOIN crash_report USING (vin, crash_date, ts)
    QUALIFY request_id = max(request_id) OVER (PARTITION BY vin, crash_date, variant.reportid)
), targets AS (
    SELECT id, legacy_id, upper(vin) AS vin, crash_date, reportid, ts
    FROM evolve_report_schema old
    QUALIFY row_number() OVER (
        PARTITION BY upper(old.vin), crash_date, reportid, ts ORDER BY id NULLS LAST, legacy_id
    ) = 1
), written AS (
    SELECT *, CASE WHEN coalesce(id, legacy_id) IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM supplied LEFT JOIN targets USING (vin, crash_date, reportid, ts)
), resulting AS (
    FROM written
    UNION ALL BY NAME
    SELECT *, 'kept' AS action
    FROM evolve_report_schema old
    WHERE NOT EXISTS (FROM written WHERE written.id = old.id OR written.legacy_id = old.legacy_id)
)
SELECT id, legacy_id, vin, crash_date, reportid, ts, action, request_id, is_update, card_title,
    coalesce((SELECT joined FROM scan_text_list WHERE list_name = 'recipients_pro'), 'report_owner') AS user_list,
    basic_swrt, basic_driving_style, post_impact_doa, prev_vehspd, prev_system_ok_brake, post_vcuhvst,
    post_system_ok_tire, post_summary
FROM resulting
