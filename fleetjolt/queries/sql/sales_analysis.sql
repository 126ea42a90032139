-- uses: monthly_sales, customer_rfm, repurchase_cycle
SELECT 'month' AS section, year_month AS subject, volume AS quantity, revenue AS amount
FROM monthly_sales
UNION ALL BY NAME
SELECT 'customer' AS section, o_custkey::VARCHAR AS subject, coalesce(quantity, 0) AS quantity,
    round_even((monetary::DECIMAL(30, 6) * 100)::DOUBLE, 0) / 100 AS amount, frequency, recency_days, mean_cycle_days
FROM customer_rfm
JOIN (SELECT o_custkey, sum(quantity) AS quantity FROM priced_lines WHERE o_orderdate IS NOT NULL GROUP BY ALL)
    USING (o_custkey)
LEFT JOIN (SELECT o_custkey, avg(cycle_days) AS mean_cycle_days FROM repurchase_cycle GROUP BY ALL)
    USING (o_custkey)
