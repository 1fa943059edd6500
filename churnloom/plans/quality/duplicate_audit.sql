WITH table_names(table_name) AS (
    VALUES ('accounts'), ('subscriptions'), ('feature_usage'), ('support_tickets'), ('churn_events')
), contents(table_name, id, content) AS (
    SELECT 'accounts', account_id, t::VARCHAR FROM accounts t
    UNION ALL
    SELECT 'subscriptions', subscription_id, t::VARCHAR FROM subscriptions t
    UNION ALL
    SELECT 'feature_usage', usage_id, t::VARCHAR FROM feature_usage t
    UNION ALL
    SELECT 'support_tickets', ticket_id, t::VARCHAR
    FROM (
        SELECT * REPLACE (
            if(isnan(resolution_time_hours), NULL, resolution_time_hours) AS resolution_time_hours,
            if(isnan(satisfaction_score), NULL, satisfaction_score) AS satisfaction_score
        )
        FROM support_tickets
    ) t
    UNION ALL
    SELECT 'churn_events', churn_event_id, t::VARCHAR
    FROM (
        SELECT * REPLACE (if(isnan(refund_amount_usd), NULL, refund_amount_usd) AS refund_amount_usd) FROM churn_events
    ) t
), compared AS (
    SELECT *, content <> min(content) OVER (PARTITION BY table_name, id) AS conflicts FROM contents
)
SELECT
    table_name,
    count(content) AS row_count,
    row_count - count(DISTINCT content) AS duplicate_rows,
    row_count - count(DISTINCT id) AS duplicate_keys,
    count(DISTINCT id) FILTER (conflicts) AS conflicting_keys
FROM table_names LEFT JOIN compared USING (table_name)
GROUP BY table_name
