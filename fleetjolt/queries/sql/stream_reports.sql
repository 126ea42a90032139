-- uses: publish_variants, crash_report
SELECT request_id, vin, crash_date,
    CASE WHEN NOT is_complete THEN 'rejected' WHEN t0 IS NULL THEN 'no_data'
         WHEN ts IS NULL THEN 'unreportable' ELSE 'reported' END AS outcome,
    own.reportid, ts, basic_driving_style, post_impact_doa, prev_vehspd,
    prev_system_ok_brake, post_vcuhvst, post_system_ok_tire, post_summary
FROM distinct_requests
LEFT JOIN anchors USING (vin, crash_date)
LEFT JOIN (FROM publish_variants WHERE sets_recipients) own USING (request_id, vin, crash_date)
LEFT JOIN crash_report USING (vin, crash_date, ts)
