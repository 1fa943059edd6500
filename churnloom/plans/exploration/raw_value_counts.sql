WITH spellings(table_name, column_name, raw_value) AS (
    SELECT 'accounts', 'industry', industry FROM accounts
    UNION ALL SELECT 'accounts', 'country', country FROM accounts
    UNION ALL SELECT 'accounts', 'referral_source', referral_source FROM accounts
    UNION ALL SELECT 'accounts', 'plan_tier', plan_tier FROM accounts
    UNION ALL SELECT 'subscriptions', 'plan_tier', plan_tier FROM subscriptions
    UNION ALL SELECT 'subscriptions', 'billing_frequency', billing_frequency FROM subscriptions
    UNION ALL SELECT 'feature_usage', 'feature_name', feature_name FROM feature_usage
    UNION ALL SELECT 'support_tickets', 'priority', priority FROM support_tickets
    UNION ALL SELECT 'churn_events', 'reason_code', reason_code FROM churn_events
)
SELECT *, count(*) AS row_count FROM spellings GROUP BY ALL
