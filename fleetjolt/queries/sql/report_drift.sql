-- uses: crash_report
WITH stored_values AS (
    FROM (
        SELECT id, upper(vin) AS vin, crash_date, reportid, COLUMNS('^(ts$|basic_|prev_|post_|figure_)')::VARCHAR
        FROM stored_reports
    ) UNPIVOT INCLUDE NULLS (stored_value FOR column_name IN (COLUMNS(* EXCLUDE (id, vin, crash_date, reportid))))
), fresh_values AS (
    FROM (SELECT vin, crash_date, COLUMNS('^(ts$|basic_|prev_|post_|figure_)')::VARCHAR FROM crash_report)
    UNPIVOT INCLUDE NULLS (fresh_value FOR column_name IN (COLUMNS(* EXCLUDE (vin, crash_date))))
)
SELECT id, column_name, vin, crash_date, reportid, stored_value, fresh_value
FROM stored_values JOIN fresh_values USING (vin, crash_date, column_name)
WHERE stored_value IS DISTINCT FROM fresh_value AND column_name <> 'post_summary' AND NOT suffix(column_name, '_list')
