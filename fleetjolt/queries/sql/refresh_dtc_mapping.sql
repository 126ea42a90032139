-- uses: stream_dtc_mapping
SELECT * EXCLUDE (response_id),
    CASE WHEN response_id IS NULL THEN 'kept' WHEN id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM stream_dtc_mapping
