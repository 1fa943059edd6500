-- uses: clean_support_tickets, clean_churn_events
SELECT DISTINCT
    account_id, ticket_id, submitted_at, churn_event_id, churn_date,
    (churn_date - submitted_at::DATE)::INTEGER AS days_to_churn
FROM clean_support_tickets JOIN clean_churn_events USING (account_id)
WHERE escalation_flag AND days_to_churn BETWEEN 0 AND 30
