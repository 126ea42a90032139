-- uses: approach_readings
SELECT vin, crash_date,
    arg_max(reading, recency) FILTER (signal_name = 'lonaccr') AS prev_lonaccr,
    arg_max(reading, recency) FILTER (signal_name = 'lataccr') AS prev_lataccr,
    arg_max(reading, recency) FILTER (signal_name = 'brkpedlperct') AS prev_brkpedlperct_crash,
    arg_max(reading, recency) FILTER (signal_name = 'vcuaccrpedlrat') AS prev_vcuaccrpedlrat_crash,
    (arg_max(reading, recency) FILTER (signal_name = 'drvrbucsts'))::INT AS belt_state
FROM anchors LEFT JOIN (FROM approach_readings WHERE recency <= 2) USING (vin, crash_date)
GROUP BY ALL
