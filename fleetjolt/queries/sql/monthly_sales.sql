-- uses: priced_lines
SELECT strftime(o_orderdate, '%Y%m') AS year_month, coalesce(sum(quantity), 0) AS volume,
    round_even((coalesce(sum(amount::DECIMAL(30, 6)), 0) * 100)::DOUBLE, 0) / 100 AS revenue
FROM priced_lines
WHERE o_orderdate IS NOT NULL
GROUP BY ALL
