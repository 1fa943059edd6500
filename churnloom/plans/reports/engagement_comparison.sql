-- uses: master_accounts
WITH metrics(Metric) AS (
    VALUES ('unique_features_used'), ('total_usage_count'), ('engagement_score'),
           ('total_tickets'), ('avg_satisfaction'), ('escalation_rate')
), observations AS (
    UNPIVOT master_accounts
    ON unique_features_used, total_usage_count, engagement_score, total_tickets, avg_satisfaction, escalation_rate
    INTO NAME Metric VALUE amount
), means AS (
    SELECT Metric, is_churned, round_even(sum(amount::DECIMAL(18, 2))::DOUBLE / count(*) * 100, 0) / 100 AS mean
    FROM observations
    GROUP BY ALL
)
SELECT Metric, max(mean) FILTER (NOT is_churned) AS Retained, max(mean) FILTER (is_churned) AS Churned
FROM metrics LEFT JOIN means USING (Metric)
GROUP BY Metric
