-- uses: pre_impact_envelope
WITH arrivals AS (
    SELECT *, coalesce(max(ts) OVER earlier - ts > 60000, false) AS late
    FROM keyed_rows
    WINDOW earlier AS (PARTITION BY vin, crash_date ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), days AS (
    SELECT vin, crash_date,
        count(DISTINCT seq) FILTER (late) AS late_rows,
        min(ts) FILTER (impctevntsts = 1 AND NOT late) AS early_t0
    FROM arrivals
    GROUP BY ALL
), early_frames AS (
    SELECT vin, crash_date, ts, nullif(arg_max(vehspd, seq), -10000) AS speed
    FROM arrivals
    WHERE NOT late AND NOT isnan(vehspd)
    GROUP BY ALL
), early_speeds AS (
    SELECT vin, crash_date, max(abs(speed)) AS early_max_speed
    FROM early_frames JOIN days USING (vin, crash_date)
    WHERE ts - early_t0 BETWEEN -10000 AND -900
    GROUP BY ALL
)
SELECT vin, crash_date, late_rows, early_t0, early_max_speed, t0, prev_max_speed,
    early_t0 IS DISTINCT FROM t0 OR early_max_speed IS DISTINCT FROM prev_max_speed AS changed
FROM anchors
JOIN pre_impact_envelope USING (vin, crash_date)
JOIN days USING (vin, crash_date)
LEFT JOIN early_speeds USING (vin, crash_date)
