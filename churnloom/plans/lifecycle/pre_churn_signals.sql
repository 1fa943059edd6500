-- uses: clean_churn_events, usage_with_account, clean_support_tickets
WITH churn_days AS (
    SELECT DISTINCT account_id, churn_date FROM clean_churn_events WHERE churn_date IS NOT NULL
), usage AS (
    SELECT
        account_id,
        churn_date,
        coalesce(sum(usage_count) FILTER (churn_date - usage_date BETWEEN 1 AND 30), 0)::BIGINT AS recent_usage,
        coalesce(sum(usage_count) FILTER (churn_date - usage_date BETWEEN 31 AND 60), 0)::BIGINT AS earlier_usage,
        (min(churn_date - usage_date) FILTER (usage_date < churn_date))::INTEGER AS days_since_usage
    FROM churn_days LEFT JOIN usage_with_account USING (account_id)
    GROUP BY ALL
), support AS (
    SELECT
        c.account_id,
        churn_date,
        count(ticket_id) AS recent_tickets,
        count(*) FILTER (escalation_flag) AS recent_escalations,
        avg(satisfaction_score) AS recent_satisfaction
    FROM churn_days c
    LEFT JOIN clean_support_tickets t
        ON t.account_id = c.account_id AND churn_date - submitted_at::DATE BETWEEN 1 AND 90
    GROUP BY ALL
)
FROM usage JOIN support USING (account_id, churn_date)
