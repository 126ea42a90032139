-- uses: scan_csv
WITH accepted AS (
    SELECT * EXCLUDE (record_id, file_name, well_formed)
    FROM scan_csv
    WHERE regexp_full_match(id, '[+-]?\d+') AND try_cast(id AS BIGINT) IS NOT NULL
        AND (del_flag IS NULL OR regexp_full_match(del_flag, '[+-]?\d+') AND try_cast(del_flag AS INT) IS NOT NULL)
        AND configuration_level || ecu || dtc_number || code_categories || dtc_level IS NOT NULL
    QUALIFY record_id = min(record_id) OVER (PARTITION BY try_cast(id AS BIGINT))
), repaired AS (
    SELECT id::BIGINT AS id, coalesce(del_flag::INT, 0) AS del_flag,
        COLUMNS('^(configuration_level|ecu|address|event_code|code_categories|dtc_.*)$'),
        coalesce(
            COLUMNS([
                'failure_scenario', 'signal', 'intelligent_analysis', 'battery_model', 'vehicle_mode', 'light_name',
                'light_signal_name', 'light_signal_value', 'img_url', 'light_id', 'img_name', 'classical_signal_name',
                'classical_signal_value', 'classical_content', 'national_level', 'enterprise_level', 'create_by',
                'update_by'
            ]),
            ' '
        ),
        coalesce(
            try_strptime(
                COLUMNS('_time$'), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d %H:%M:%S', '%Y-%m-%d']
            ),
            TIMESTAMP '1997-01-01'
        )
    FROM accepted
)
SELECT *, false AS appended FROM dtc_dictionary
UNION ALL BY NAME
SELECT *, true AS appended FROM repaired ANTI JOIN dtc_dictionary USING (id)
