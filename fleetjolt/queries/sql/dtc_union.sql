-- uses: incident_window
WITH members AS (
    SELECT vin, crash_date, CASE WHEN dt <= -5000 THEN 'pre' ELSE 'post' END AS phase,
        unnest(json_keys(faults)) AS dtc_number, unnest(json_extract(faults, '$.*')) AS raised_by
    FROM (SELECT *, try_cast(dtc_code AS JSON) AS faults FROM incident_window)
    WHERE json_type(faults) = 'OBJECT' AND (dt BETWEEN -30000 AND -5000 OR dt BETWEEN -3500 AND 10000)
)
SELECT DISTINCT vin, crash_date, phase, dtc_number,
    unnest(CASE WHEN json_type(raised_by) = 'ARRAY' THEN raised_by ->> '$[*]' ELSE [raised_by ->> '$'] END) AS ecu
FROM members
