-- uses: incident_frames
WITH leading_up AS (
    SELECT vin, crash_date, ts, dt,
        sqrt(lonaccr * lonaccr + lataccr * lataccr) AS magnitude,
        degrees(atan2(lataccr, lonaccr)) + 180 AS force_angle
    FROM incident_frames
    WHERE dt BETWEEN -600000 AND 0
    QUALIFY row_number() OVER (PARTITION BY vin, crash_date ORDER BY ts DESC) <= 6
        AND count(*) OVER (PARTITION BY vin, crash_date) >= 6
), peaks AS (
    FROM leading_up
    WHERE dt >= -10000 AND magnitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vin, crash_date ORDER BY magnitude DESC, ts) = 1
)
SELECT vin, crash_date, ts AS peak_ts, magnitude,
    CASE WHEN magnitude >= 0.1 THEN (ceil(force_angle / 45 - 0.5) * 45)::INT % 360 ELSE 360 END AS direction
FROM anchors LEFT JOIN peaks USING (vin, crash_date)
