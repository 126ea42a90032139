-- uses: frame_delta
WITH scored AS (
    SELECT vin, crash_date, count(*) FILTER (speed_delta > 20) AS speed_jumps,
        list_sum([
            speed_jumps >= 2, max(vehspd) > 175, max(brkpedlperct) > 80, max(vcuaccrpedlrat) > 80,
            max(lataccr) > 0.4, max(lonaccr) > 0.8
        ]::INT[])::INT AS score
    FROM frame_delta JOIN incident_frames USING (vin, crash_date, ts, vehspd)
    GROUP BY vin, crash_date
)
SELECT vin, crash_date, speed_jumps, score,
    CASE WHEN score = 0 THEN 'very_steady' WHEN score <= 2 THEN 'fairly_steady'
         WHEN score > 2 THEN 'aggressive' END AS style
FROM anchors LEFT JOIN scored USING (vin, crash_date)
