WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, '[^\n]*\n|[^\n]+') AS lines,
        len(lines) AS n,
        [('0x' || substr(sha256('7:' || doc_id), start, 8))::BIGINT FOR start IN [1, 9, 17, 25]] AS draws
    FROM documents
), placed AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(content, '<[PSM]>') THEN 'plain'
             WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), cut AS (
    SELECT *, coalesce(array_to_string(lines[1:low], ''), '') AS head,
        coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(lines[high + 1:], ''), '') AS tail
    FROM placed
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                     WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                     ELSE content END) AS output_sha256,
    sha256(content) AS restored_sha256
FROM cut
