-- uses: lookup_replies
WITH questions AS (
    SELECT configuration_level, items IS NOT NULL AS succeeded,
        [item ->> 'dtcNumber' FOR item IN items] AS answers, unnest(list_distinct(dtc_numbers)) AS dtc_number
    FROM lookup_replies
)
SELECT configuration_level, dtc_number, count(*) AS asked,
    count(*) FILTER (list_contains(answers, dtc_number)) AS answered,
    count(*) FILTER (succeeded) - answered AS omitted,
    count(*) FILTER (NOT succeeded) AS failed
FROM questions
GROUP BY configuration_level, dtc_number
