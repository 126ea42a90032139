WITH finite AS (
    FROM embeddings
    WHERE len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT vec_id, label, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS value
FROM finite
WHERE len(embedding) = (SELECT len(embedding) FROM finite GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
