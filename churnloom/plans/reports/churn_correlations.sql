-- uses: master_accounts
WITH measures AS (
    SELECT unnest(['is_churned', 'seats', 'total_mrr', 'max_tenure_months', 'unique_features_used',
                   'engagement_score', 'total_errors', 'total_tickets', 'avg_satisfaction', 'escalation_rate'])
               AS measure,
           unnest(range(10)) AS place
), observations AS (
    UNPIVOT (
        SELECT account_id, is_churned::DOUBLE AS is_churned, seats, total_mrr, max_tenure_months,
               unique_features_used, engagement_score, total_errors, total_tickets, avg_satisfaction, escalation_rate
        FROM master_accounts
    ) ON COLUMNS(* EXCLUDE (account_id)) INTO NAME measure VALUE amount
), observed AS (
    SELECT
        a.measure AS measure_a,
        b.measure AS measure_b,
        count(*) AS account_count,
        if(count(DISTINCT a.amount) > 1 AND count(DISTINCT b.amount) > 1, corr(a.amount, b.amount), NULL)
            AS correlation
    FROM observations a JOIN observations b USING (account_id)
    GROUP BY ALL
)
SELECT measure_a, measure_b, coalesce(account_count, 0) AS account_count, correlation
FROM (SELECT a.measure AS measure_a, b.measure AS measure_b FROM measures a JOIN measures b ON a.place < b.place)
LEFT JOIN observed USING (measure_a, measure_b)
