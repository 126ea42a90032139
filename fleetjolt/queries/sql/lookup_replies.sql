SELECT response_id, configuration_level, dtc_numbers,
    CASE WHEN (reply ->> '$.respCode') = '00000' AND json_type(reply, '$.respData') = 'ARRAY'
         THEN json_extract(reply, '$.respData[*]') END AS items
FROM (SELECT DISTINCT *, try_cast(body AS JSON) AS reply FROM dtc_responses)
WHERE configuration_level IS NOT NULL
