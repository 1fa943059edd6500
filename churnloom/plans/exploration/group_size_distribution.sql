WITH sizes AS (
    SELECT 'subscriptions' AS table_name, count(*) AS group_size FROM subscriptions GROUP BY account_id
    UNION ALL
    SELECT 'churn_events', count(*) FROM churn_events GROUP BY account_id
)
SELECT *, count(*) AS account_count FROM sizes GROUP BY ALL
