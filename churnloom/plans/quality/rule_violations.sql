-- uses: clean_accounts, clean_subscriptions, usage_rows, clean_support_tickets, clean_churn_events
WITH raw_dates(table_name, row_id, texts, pattern) AS (
    SELECT 'accounts', account_id, [signup_date], '' FROM accounts
    UNION ALL SELECT 'subscriptions', subscription_id, [start_date, end_date], '' FROM subscriptions
    UNION ALL SELECT 'feature_usage', usage_id, [usage_date], '' FROM feature_usage
    UNION ALL SELECT 'churn_events', churn_event_id, [churn_date], '' FROM churn_events
    UNION ALL SELECT 'support_tickets', ticket_id, [submitted_at, closed_at],
                     '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?' FROM support_tickets
), checks AS (
    SELECT
        table_name, row_id,
        list_bool_or([
            t <> '' AND try_cast(regexp_extract(t, '^\d{4}-\d\d-\d\d' || pattern || '$') AS TIMESTAMP) IS NULL
            FOR t IN [regexp_replace(r, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') FOR r IN texts]
        ]) AS bad_date
    FROM raw_dates
    UNION ALL BY NAME
    SELECT 'accounts' AS table_name, account_id AS row_id,
           plan_tier NOT IN ('Basic', 'Pro', 'Enterprise') AS bad_category
    FROM clean_accounts
    UNION ALL BY NAME
    SELECT 'subscriptions' AS table_name, subscription_id AS row_id,
           a.account_id IS NULL AS unknown_parent,
           start_date < signup_date AS before_signup,
           end_date < start_date AS ends_before_start,
           s.plan_tier NOT IN ('Basic', 'Pro', 'Enterprise') OR billing_frequency NOT IN ('monthly', 'annual')
               AS bad_category
    FROM clean_subscriptions s LEFT JOIN clean_accounts a USING (account_id)
    UNION ALL BY NAME
    SELECT 'feature_usage' AS table_name, usage_id AS row_id,
           s.subscription_id IS NULL AS unknown_parent,
           usage_date < start_date OR usage_date > end_date AS outside_subscription
    FROM usage_rows LEFT JOIN clean_subscriptions s USING (subscription_id)
    UNION ALL BY NAME
    SELECT 'support_tickets' AS table_name, ticket_id AS row_id,
           a.account_id IS NULL AS unknown_parent,
           submitted_at::DATE < signup_date AS before_signup,
           closed_at < submitted_at AS ends_before_start,
           priority NOT IN ('low', 'medium', 'high', 'urgent') AS bad_category,
           satisfaction_score < 1 OR satisfaction_score > 5 AS bad_score
    FROM clean_support_tickets LEFT JOIN clean_accounts a USING (account_id)
    UNION ALL BY NAME
    SELECT 'churn_events' AS table_name, churn_event_id AS row_id,
           a.account_id IS NULL AS unknown_parent,
           churn_date < signup_date AS before_signup
    FROM clean_churn_events LEFT JOIN clean_accounts a USING (account_id)
)
SELECT table_name, row_id, rule_name, count(*) AS bad_rows
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (table_name, row_id)) INTO NAME rule_name VALUE is_broken)
WHERE is_broken
GROUP BY ALL
