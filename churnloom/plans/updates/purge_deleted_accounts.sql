-- uses: account_rows, clean_accounts, clean_subscriptions, usage_with_account, clean_support_tickets, clean_churn_events
WITH deleted AS (
    SELECT account_id AS removed_id
    FROM account_rows
    WHERE update_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, update_id DESC) = 1 AND is_deleted
), owned AS (
    SELECT 'accounts' AS owner_table, account_id FROM clean_accounts
    UNION ALL SELECT 'subscriptions', account_id FROM clean_subscriptions
    UNION ALL SELECT 'feature_usage', account_id FROM usage_with_account
    UNION ALL SELECT 'support_tickets', account_id FROM clean_support_tickets
    UNION ALL SELECT 'churn_events', account_id FROM clean_churn_events
)
SELECT
    table_name,
    count(owner_table) AS rows_before,
    count(removed_id) AS rows_removed,
    count(DISTINCT removed_id) AS accounts_removed,
    rows_before - rows_removed AS rows_after
FROM unnest(['accounts', 'subscriptions', 'feature_usage', 'support_tickets', 'churn_events']) AS stored(table_name)
LEFT JOIN owned ON owner_table = table_name
LEFT JOIN deleted ON removed_id = account_id
GROUP BY table_name
