-- uses: flatten_dtc_responses
WITH latest AS (
    FROM flatten_dtc_responses
    QUALIFY row_number() OVER (
        PARTITION BY configuration_level, dtc_number, dtc_level ORDER BY response_id DESC, item_no DESC
    ) = 1
), written AS (
    SELECT * EXCLUDE (item_no)
    FROM latest
    LEFT JOIN (SELECT configuration_level, dtc_number, dtc_level, min(id) AS id FROM dtc_mapping GROUP BY ALL)
        USING (configuration_level, dtc_number, dtc_level)
)
FROM dtc_mapping ANTI JOIN written USING (id)
UNION ALL BY NAME
FROM written
