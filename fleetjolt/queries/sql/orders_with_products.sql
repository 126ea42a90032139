-- uses: priced_lines
SELECT l_orderkey, l_partkey, o_custkey, p_name, l_quantity, p_retailprice, amount,
    year(o_orderdate)::INT AS order_year, month(o_orderdate)::INT AS order_month,
    strftime(o_orderdate, '%Y%m') AS year_month
FROM priced_lines
