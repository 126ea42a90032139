-- uses: dtc_lookup
WITH details AS (
    SELECT *, json_object(
        'dtcNumber', dtc_number, 'dtcDescriptionCh', description, 'dtcLevel', dtc_level, 'ECU', ecu
    )::VARCHAR AS detail
    FROM dtc_lookup
)
SELECT vin, crash_date,
    concat('[', string_agg(detail, ',' ORDER BY dtc_number, ecu NULLS FIRST) FILTER (phase = 'pre'), ']')
        AS prev_dtc_list,
    concat('[', string_agg(detail, ',' ORDER BY dtc_number, ecu NULLS FIRST) FILTER (phase = 'post'), ']')
        AS post_dtc_list
FROM anchors LEFT JOIN details USING (vin, crash_date)
GROUP BY ALL
