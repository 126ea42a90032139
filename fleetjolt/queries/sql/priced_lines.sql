SELECT *,
    CASE WHEN NOT isnan(l_quantity) THEN l_quantity END AS quantity,
    CASE WHEN NOT isnan(l_quantity * p_retailprice) THEN l_quantity * p_retailprice END AS amount
FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey
