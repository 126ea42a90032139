-- uses: usable_features
WITH deviations AS (
    SELECT place, CASE WHEN count(DISTINCT value) = 1 THEN 1 ELSE stddev_pop(value) END AS deviation
    FROM usable_features
    GROUP BY ALL
)
SELECT vec_id, list(value / deviation ORDER BY place) AS whitened
FROM usable_features JOIN deviations USING (place)
GROUP BY ALL
