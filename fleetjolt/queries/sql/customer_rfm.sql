-- uses: priced_lines
SELECT o_custkey, floor(epoch(TIMESTAMP '2002-01-01' - max(o_orderdate)) / 86400)::INT AS recency_days,
    count(DISTINCT o_orderkey) AS frequency, coalesce(sum(amount), 0) AS monetary
FROM priced_lines
WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
GROUP BY ALL
