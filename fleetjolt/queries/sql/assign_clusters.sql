-- uses: usable_features
WITH means AS (
    SELECT label AS cluster, place, avg(value) AS mean FROM usable_features WHERE label IS NOT NULL GROUP BY ALL
)
SELECT vec_id, cluster, sqrt(sum((value - mean) * (value - mean))) AS distance
FROM usable_features LEFT JOIN means USING (place)
GROUP BY vec_id, cluster
QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
