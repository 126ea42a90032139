-- uses: lookup_replies
SELECT response_id, item_no::INT AS item_no, configuration_level,
    coalesce(item ->> 'ecu', '') AS ecu,
    coalesce(item ->> 'address', '') AS address,
    coalesce(item ->> 'dtcNumber', '') AS dtc_number,
    coalesce(item ->> 'codeCategories', '') AS code_categories,
    coalesce(item ->> 'dtcDescription', '') AS dtc_description,
    coalesce(item ->> 'dtcDescriptionCn', item ->> 'dtcDescriptionCh', '') AS dtc_description_ch,
    coalesce(item ->> 'dtcDetailDescriptionCh', '') AS dtc_detail_description_ch,
    coalesce(item ->> 'dtcDetailDescription', '') AS dtc_detail_description,
    coalesce(item ->> 'dtcRootCause', '') AS dtc_root_cause,
    coalesce(item ->> 'dtcLevel', '') AS dtc_level,
    coalesce(item ->> 'lightName', '') AS light_name,
    coalesce(item ->> 'lightSignalName', '') AS light_signal_name,
    coalesce(item ->> 'lightSignalValue', '') AS light_signal_value,
    coalesce(item ->> 'classicalSignalName', '') AS classical_signal_name,
    coalesce(item ->> 'classicalSignalValue', '') AS classical_signal_value,
    coalesce(item ->> 'classicalContent', '') AS classical_content,
    coalesce(item ->> 'nationalLevel', '') AS national_level,
    coalesce(item ->> 'enterpriseLevel', '') AS enterprise_level
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM lookup_replies)
WHERE json_type(item) = 'OBJECT'
