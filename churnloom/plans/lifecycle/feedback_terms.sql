WITH comment_words AS (
    SELECT
        lower(regexp_replace(reason_code, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS reason,
        list_distinct(regexp_extract_all(lower(feedback_text), '\pL{3,}')) AS words
    FROM churn_events
    WHERE reason <> '' AND len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY reason) AS of_reason, count(*) OVER () AS of_all FROM comment_words
), counts AS (
    SELECT reason AS reason_code, word, of_reason, of_all, count(*) AS comments
    FROM (SELECT *, unnest(words) AS word FROM sized)
    GROUP BY ALL
), scored AS (
    SELECT
        reason_code, word, comments,
        (comments * of_all - of_reason * sum(comments) OVER (PARTITION BY word)) / of_all AS excess
    FROM counts
)
SELECT *, (row_number() OVER (PARTITION BY reason_code ORDER BY excess DESC, word))::INTEGER AS word_rank
FROM scored
QUALIFY word_rank <= 20
