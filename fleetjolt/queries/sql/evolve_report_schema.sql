FROM stored_reports
UNION ALL BY NAME
SELECT * EXCLUDE (id, post_frntmotmodsts, post_remotmodsts), id AS legacy_id,
    CASE WHEN COLUMNS('motmodsts') LIKE '%,%'
         THEN list_contains(try_cast(string_split(COLUMNS('motmodsts'), ',') AS INT[]), 9)::INT
         ELSE (try_cast(COLUMNS('motmodsts') AS INT) IN (1, 9))::INT END
FROM legacy_reports
