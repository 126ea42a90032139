WITH tokenised AS (
    SELECT *, regexp_extract_all(csv_text || ',', '(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?,') AS tokens
    FROM dtc_csv_records
    WHERE record_no <> 0
), split AS (
    SELECT record_id, file_name,
        len(tokens) = 34 AND array_to_string(tokens, '') = csv_text || ',' AS well_formed,
        CASE WHEN well_formed THEN [
            nullif(CASE WHEN token LIKE '"%' THEN replace(token[2:-3], '""', '"') ELSE token[:-2] END, '')
            FOR token IN tokens
        ] END AS f
    FROM tokenised
)
SELECT record_id, file_name, well_formed,
    f[1] AS id, f[2] AS configuration_level, f[3] AS ecu, f[4] AS address, f[5] AS dtc_number,
    f[6] AS event_code, f[7] AS code_categories, f[8] AS dtc_description, f[9] AS dtc_description_ch,
    f[10] AS dtc_detail_description_ch, f[11] AS dtc_detail_description, f[12] AS dtc_root_cause,
    f[13] AS dtc_level, f[14] AS failure_scenario, f[15] AS signal, f[16] AS intelligent_analysis,
    f[17] AS battery_model, f[18] AS vehicle_mode, f[19] AS light_name, f[20] AS light_signal_name,
    f[21] AS light_signal_value, f[22] AS img_url, f[23] AS light_id, f[24] AS img_name,
    f[25] AS classical_signal_name, f[26] AS classical_signal_value, f[27] AS classical_content,
    f[28] AS national_level, f[29] AS enterprise_level, f[30] AS create_by, f[31] AS create_time,
    f[32] AS update_by, f[33] AS update_time, f[34] AS del_flag
FROM split
