-- uses: publish_variants, incident_city, upsert_category
WITH announcements AS (
    SELECT request_id, 1 AS business_type, reportid AS report_id, vin,
        (SELECT level FROM upsert_category WHERE db_result = 'fleet_pro.stored_reports' AND action <> 'kept')
            AS level,
        ts AS trigger_time, location AS happen_location, card_title, coalesce(joined, 'report_owner') AS user_list
    FROM publish_variants
    JOIN distinct_requests USING (request_id, vin, crash_date)
    JOIN incident_city USING (vin, crash_date)
    LEFT JOIN scan_text_list
        ON list_name = 'recipients_' || CASE dev_pre_pro WHEN 0 THEN 'dev' WHEN 1 THEN 'pre' WHEN 2 THEN 'pro' END
    WHERE sets_recipients
)
SELECT *, json_object(
    'businessType', business_type, 'reportId', report_id, 'vin', vin, 'level', level, 'triggerTime', trigger_time,
    'happenLocation', happen_location, 'cardTitle', card_title, 'userList', user_list
)::VARCHAR AS payload
FROM announcements
