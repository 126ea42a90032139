-- uses: incident_frames
SELECT vin, crash_date, signal_name, reading,
    row_number() OVER (PARTITION BY vin, crash_date, signal_name ORDER BY ts DESC) AS recency
FROM (FROM incident_frames WHERE dt BETWEEN -10000 AND 0)
UNPIVOT (reading FOR signal_name IN (
    vehspd, lonaccr, lataccr, brkpedlperct, vcuaccrpedlrat, pinionsteeragl, pinionsteeraglspd,
    vcuactgearlvr, drvrbucsts
))
