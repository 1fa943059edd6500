-- uses: account_churn_status, clean_subscriptions, clean_feature_usage, clean_support_tickets, clean_churn_events
WITH nulls AS (
    SELECT 'accounts_clean' AS output_name, count(*) AS row_count, count(DISTINCT t) AS different,
           count(*) - count(COLUMNS(*)) FROM clean_accounts t
    UNION ALL BY NAME
    SELECT 'account_churn_status' AS output_name, count(*) AS row_count, count(DISTINCT t) AS different,
           count(*) - count(COLUMNS(*)) FROM account_churn_status t
    UNION ALL BY NAME
    SELECT 'subscriptions_clean' AS output_name, count(*) AS row_count, count(DISTINCT t) AS different,
           count(*) - count(COLUMNS(*)) FROM clean_subscriptions t
    UNION ALL BY NAME
    SELECT 'feature_usage_clean' AS output_name, count(*) AS row_count, count(DISTINCT usage_id) AS different,
           count(*) - count(COLUMNS(*)) FROM clean_feature_usage
    UNION ALL BY NAME
    SELECT 'support_tickets_clean' AS output_name, count(*) AS row_count, count(DISTINCT ticket_id) AS different,
           count(*) - count(COLUMNS(*)) FROM clean_support_tickets
    UNION ALL BY NAME
    SELECT 'churn_events_clean' AS output_name, count(*) AS row_count, count(DISTINCT churn_event_id) AS different,
           count(*) - count(COLUMNS(*)) FROM clean_churn_events
)
SELECT output_name, column_name, row_count, null_count, row_count - different AS duplicates
FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (output_name, row_count, different)) INTO NAME column_name VALUE null_count)
