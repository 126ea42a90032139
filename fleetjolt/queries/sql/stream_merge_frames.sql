-- uses: merge_frames
SELECT vin, crash_date, ts, last_seq, vehspd, lonaccr, lataccr, brkpedlperct, vcuaccrpedlrat, vcuactgearlvr
FROM merge_frames
JOIN (SELECT vin, crash_date, ts, max(seq) AS last_seq FROM keyed_rows GROUP BY ALL) USING (vin, crash_date, ts)
