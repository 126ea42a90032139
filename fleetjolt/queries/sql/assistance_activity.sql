-- uses: incident_frames
WITH states AS (
    SELECT vin, crash_date, ts,
        noasysstsfrmadd BETWEEN 3 AND 9 AS noa, adsaccstsfrmadd BETWEEN 2 AND 6 AS acc,
        drvpltsysstsfrmadd BETWEEN 3 AND 11 AS lcc, adsaebstsfrmadd = 2 AS aeb
    FROM incident_frames
    WHERE dt BETWEEN -10000 AND 0
), runs AS (
    SELECT *, count(*) FILTER (active IS NOT TRUE) OVER (PARTITION BY vin, crash_date, name ORDER BY ts) AS run
    FROM states UNPIVOT INCLUDE NULLS (active FOR name IN (noa, acc, lcc, aeb))
), first_runs AS (
    FROM runs WHERE active QUALIFY run = min(run) OVER (PARTITION BY vin, crash_date, name)
), fired AS (
    SELECT vin, crash_date,
        max((adsfcwstsfrmadd = 2)::INT) AS prev_fcw_status, max((adsaebstsfrmadd = 2)::INT) AS prev_aeb_status
    FROM incident_frames
    WHERE dt BETWEEN -20000 AND 0
    GROUP BY ALL
)
SELECT vin, crash_date,
    min(ts) FILTER (name = 'noa') AS figure_noa_start, max(ts) FILTER (name = 'noa') AS figure_noa_end,
    min(ts) FILTER (name = 'acc') AS figure_acc_start, max(ts) FILTER (name = 'acc') AS figure_acc_end,
    min(ts) FILTER (name = 'lcc') AS figure_lcc_start, max(ts) FILTER (name = 'lcc') AS figure_lcc_end,
    min(ts) FILTER (name = 'aeb') AS figure_aeb_start, max(ts) FILTER (name = 'aeb') AS figure_aeb_end,
    prev_fcw_status, prev_aeb_status
FROM fired LEFT JOIN first_runs USING (vin, crash_date)
GROUP BY ALL
