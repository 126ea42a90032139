-- uses: scan_text_list
SELECT id, vin, crash_date, reportid, ts, recipients AS user_list, stored IS DISTINCT FROM recipients AS changed
FROM (
    SELECT * RENAME (user_list AS stored),
        coalesce((SELECT joined FROM scan_text_list WHERE list_name = 'recipients_pro'), 'report_owner')
            AS recipients
    FROM stored_reports
)
