-- uses: first_impact, pre_impact_envelope
WITH incoming AS (
    SELECT vin, crash_date, warning_id AS reportid, t0 AS ts, vid, warning_id AS warningid, 1 AS impctevntsts,
        try_cast(COLUMNS('^prev_')::VARCHAR AS DECIMAL(18, 4))
    FROM first_impact JOIN pre_impact_envelope USING (vin, crash_date)
    WHERE vid IS NOT NULL AND warning_id IS NOT NULL
), targets AS (
    SELECT id, upper(vin) AS vin, crash_date, reportid, ts, basic_drive_mode, post_impact_doa, user_list
    FROM stored_reports s
    QUALIFY id = min(id) OVER (PARTITION BY upper(s.vin), crash_date, reportid, ts)
), written AS (
    SELECT id, incoming.*, basic_drive_mode, post_impact_doa, user_list,
        CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM incoming LEFT JOIN targets USING (vin, crash_date, reportid, ts)
)
FROM written
UNION ALL BY NAME
SELECT id, vin, crash_date, reportid, ts, vid, warningid, impctevntsts, COLUMNS('^prev_(max|min)_'),
    basic_drive_mode, post_impact_doa, user_list, 'kept' AS action
FROM stored_reports ANTI JOIN written USING (id)
