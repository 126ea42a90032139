-- uses: distinct_requests, first_impact
WITH served AS (
    SELECT *, unnest(CASE WHEN dev_pre_pro = 2 THEN [true] ELSE [true, false] END) AS sets_recipients
    FROM distinct_requests JOIN first_impact USING (vin, crash_date)
    WHERE is_complete AND vid IS NOT NULL AND warning_id IS NOT NULL
)
SELECT request_id,
    warning_id || CASE WHEN NOT sets_recipients OR dev_pre_pro = 2 THEN ''
        WHEN dev_pre_pro = 0 THEN '_dev' WHEN dev_pre_pro = 1 THEN '_pre' ELSE '_branch' END AS reportid,
    vin, crash_date, t0 AS ts, sets_recipients, dev_pre_pro <> 2 AS is_update,
    concat(CASE WHEN is_update THEN '[Update] ' END, 'Automated crash analysis VIN-', right(vin, 6)) AS card_title
FROM served
