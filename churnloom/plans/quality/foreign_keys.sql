-- Each link between source tables, with all raw ids of its child rows and of its parent rows.
SELECT 'subscriptions' AS child_table, 'accounts' AS parent_table,
       ARRAY(SELECT account_id FROM subscriptions) AS child_ids, ARRAY(SELECT account_id FROM accounts) AS parent_ids
UNION ALL
SELECT 'feature_usage', 'subscriptions',
       ARRAY(SELECT subscription_id FROM feature_usage), ARRAY(SELECT subscription_id FROM subscriptions)
UNION ALL
SELECT 'support_tickets', 'accounts',
       ARRAY(SELECT account_id FROM support_tickets), ARRAY(SELECT account_id FROM accounts)
UNION ALL
SELECT 'churn_events', 'accounts',
       ARRAY(SELECT account_id FROM churn_events), ARRAY(SELECT account_id FROM accounts)
