-- uses: alarm_events, distinct_requests, anchors
WITH mentions AS (
    FROM alarm_events UNION ALL BY NAME FROM distinct_requests UNION ALL BY NAME FROM anchors
), crashes AS (
    SELECT vin, crash_date,
        count(DISTINCT warning_id) AS alarms, count(DISTINCT request_id) AS requests, max(t0) AS t0
    FROM mentions
    WHERE vin IS NOT NULL AND crash_date IS NOT NULL
    GROUP BY ALL
)
SELECT c.vin, c.crash_date, alarms, requests, count(id) AS reports, t0,
    CASE WHEN t0 IS NULL THEN 'no_incident' WHEN bool_or(ts = t0) THEN 'reported'
         WHEN reports > 0 THEN 'stale_report' WHEN requests > 0 THEN 'pending' ELSE 'unrequested' END AS state
FROM crashes c LEFT JOIN stored_reports s ON upper(s.vin) = c.vin AND s.crash_date = c.crash_date
GROUP BY c.vin, c.crash_date, alarms, requests, t0
