-- uses: usage_with_account, subscription_rollup
WITH stripped AS (
    SELECT
        nullif(regexp_replace(COLUMNS(['account_id', 'churn_date', 'reason_code']),
                              '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''),
        regexp_replace(' ' || lower(feedback_text) || ' ', '[^\pL\p{Nd}]+', ' ', 'g') AS spaced
    FROM churn_events
), features AS (
    SELECT feature_name, regexp_replace(' ' || feature_name || ' ', '[^\pL\p{Nd}]+', ' ', 'g') AS phrase
    FROM (SELECT DISTINCT feature_name FROM usage_with_account)
), first_uses AS (
    SELECT account_id, feature_name, min(usage_date) AS first_use FROM usage_with_account GROUP BY ALL
), mentions AS (
    SELECT
        feature_name, coalesce(lower(reason_code), '(none)') AS reason, account_id,
        count(*) AS comments,
        bool_or(first_use <= try_cast(regexp_extract(churn_date, '^\d{4}-\d\d-\d\d$') AS DATE)) AS had_used
    FROM stripped
    JOIN features ON phrase <> ' ' AND contains(spaced, phrase)
    LEFT JOIN first_uses USING (account_id, feature_name)
    GROUP BY ALL
)
SELECT
    feature_name, reason AS reason_code,
    sum(comments)::BIGINT AS comments,
    count(*) AS account_count,
    count(*) FILTER (had_used) AS prior_users,
    round_even(coalesce(sum(total_mrr::DECIMAL(18, 6)), 0)::DOUBLE * 100, 0) / 100 AS total_mrr
FROM mentions LEFT JOIN subscription_rollup USING (account_id)
GROUP BY ALL
