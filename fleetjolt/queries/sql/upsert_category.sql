-- uses: scan_text_list
WITH incoming AS (
    SELECT 1 AS business_type, 'severe crash' AS description, 'airbag_deployed' AS level,
        coalesce((SELECT joined FROM scan_text_list WHERE list_name = 'signals_shown'), 'VehSpd,LonAccr,LatAccr')
            AS signal_list,
        name || '.telemetry' AS db_source, name || '.stored_reports' AS db_result
    FROM (VALUES ('fleet_dev'), ('fleet_pre'), ('fleet_pro')) databases(name)
), stored AS (
    SELECT *, id = min(id) OVER (PARTITION BY business_type, db_result) AS is_first FROM report_categories
)
SELECT s.* EXCLUDE (is_first) REPLACE (coalesce(i.signal_list, s.signal_list) AS signal_list),
    CASE WHEN i.db_result IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM stored s LEFT JOIN incoming i ON is_first AND s.business_type = i.business_type AND s.db_result = i.db_result
UNION ALL BY NAME
SELECT *, 'inserted' AS action FROM incoming ANTI JOIN stored USING (business_type, db_result)
