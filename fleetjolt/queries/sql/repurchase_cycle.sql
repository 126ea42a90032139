-- uses: priced_lines
SELECT o_orderkey, o_custkey, lag(o_orderkey) OVER purchases AS previous_orderkey,
    floor(epoch(o_orderdate - lag(o_orderdate) OVER purchases) / 86400)::INT AS cycle_days
FROM (SELECT DISTINCT o_orderkey, o_custkey, o_orderdate FROM priced_lines)
WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
WINDOW purchases AS (PARTITION BY o_custkey ORDER BY o_orderdate, o_orderkey)
QUALIFY previous_orderkey IS NOT NULL
