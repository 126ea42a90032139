SELECT list_name, count(*) AS line_count,
    string_agg(value, ',' ORDER BY line_id) AS joined,
    string_agg(DISTINCT trim(value, ' '), ',' ORDER BY trim(value, ' ')) AS distinct_joined
FROM (SELECT *, trim(line_text, '''') AS value FROM config_lines)
GROUP BY ALL
