WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS toxic, concat(
        CASE WHEN len(words) < 100 THEN 'A' END,
        CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(content, '[A-Z]')) > 10 * length(content) THEN 'C' END,
        CASE WHEN regexp_matches(content, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY content) THEN 'E' END
    ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique([a.letter, b.letter, c.letter, d.letter, e.letter]) = 5
), applied AS (
    SELECT *, filter_order[step] AS letter,
        coalesce(list_min([strpos(filter_order, x) FOR x IN regexp_extract_all(failed, '.')]), 6) AS removed_at
    FROM (SELECT *, count(*) AS docs FROM judged GROUP BY ALL), steps
), counted AS (
    SELECT part, filter_order, step,
        sum(IF(removed_at > step, docs, 0))::BIGINT AS kept,
        sum(IF(removed_at = step, docs, 0))::BIGINT AS removed,
        sum(IF(removed_at < step AND contains(failed, letter), docs, 0))::BIGINT AS redundant,
        sum(IF(failed = letter, docs, 0))::BIGINT AS unique_fails,
        sum(IF(removed_at = step AND good, docs, 0))::BIGINT AS good_lost,
        sum(IF(removed_at = step AND toxic, docs, 0))::BIGINT AS toxic_lost
    FROM applied
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counted
