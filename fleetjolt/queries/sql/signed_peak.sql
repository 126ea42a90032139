-- uses: approach_readings
WITH peaks AS (
    SELECT vin, crash_date, signal_name,
        CASE WHEN abs(max(reading)) >= abs(min(reading)) THEN max(reading) ELSE min(reading) END AS peak
    FROM approach_readings
    WHERE recency <= CASE WHEN signal_name IN ('brkpedlperct', 'vcuaccrpedlrat') THEN 10 ELSE 3 END
    GROUP BY ALL
)
SELECT vin, crash_date,
    max(peak) FILTER (signal_name = 'vehspd') AS prev_vehspd,
    max(peak) FILTER (signal_name = 'pinionsteeragl') AS prev_pinionsteeragl,
    max(peak) FILTER (signal_name = 'pinionsteeraglspd') AS prev_pinionsteeraglspd,
    (max(peak) FILTER (signal_name = 'vcuactgearlvr'))::INT AS prev_vcuactgearlvr,
    max(peak) FILTER (signal_name = 'brkpedlperct') AS prev_brkpedlperct,
    max(peak) FILTER (signal_name = 'vcuaccrpedlrat') AS prev_vcuaccrpedlrat
FROM anchors LEFT JOIN peaks USING (vin, crash_date)
GROUP BY ALL
