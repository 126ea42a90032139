-- uses: distinct_requests, anchors
SELECT request_id, vin, crash_date, right(vin, 6) AS vin_tail,
    CASE WHEN has_rows THEN 'no_impact' ELSE 'no_rows' END AS reason,
    format('Crash analysis for VIN-{} on {} lacks its source data ({}).', vin_tail, crash_date, reason) AS message
FROM distinct_requests
LEFT JOIN (SELECT DISTINCT vin, crash_date, true AS has_rows FROM keyed_rows) USING (vin, crash_date)
ANTI JOIN anchors USING (vin, crash_date)
WHERE is_complete
