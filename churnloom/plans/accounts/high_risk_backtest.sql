-- uses: account_month_history, clean_accounts, clean_subscriptions, usage_rows, clean_churn_events
WITH assessed AS (
    SELECT account_id, month_end, mrr FROM account_month_history WHERE mrr > 0 AND month_end <= DATE '2024-11-30'
), started AS (
    FROM (SELECT DISTINCT month_end FROM assessed) JOIN clean_subscriptions ON start_date <= month_end
), tenures AS (
    SELECT account_id, month_end, max(round_even((least(end_date, month_end) - start_date) / 30 * 10, 0) / 10) AS tenure
    FROM started
    GROUP BY ALL
), totals AS (
    SELECT account_id, month_end, count(DISTINCT feature_name) AS features, coalesce(sum(usage_count), 0) AS uses
    FROM started JOIN usage_rows USING (subscription_id)
    WHERE usage_date <= month_end
    GROUP BY ALL
), scores AS (
    SELECT
        account_id, month_end,
        round_even((features / nullif(max(features) OVER that_day, 0) * 50
                    + uses / nullif(max(uses) OVER that_day, 0) * 50) * 100, 0) / 100 AS score
    FROM totals
    WINDOW that_day AS (PARTITION BY month_end)
), flagged AS (
    SELECT
        month_end,
        if(coalesce(score, 0) < 25 AND plan_tier IN ('Basic', 'Free') AND tenure <= 3, 1, 0) AS HighRisk,
        mrr,
        EXISTS (
            FROM clean_churn_events e
            WHERE e.account_id = assessed.account_id AND e.churn_date - assessed.month_end BETWEEN 1 AND 90
        ) AS cancels
    FROM assessed
    JOIN clean_accounts USING (account_id)
    JOIN tenures USING (account_id, month_end)
    LEFT JOIN scores USING (account_id, month_end)
)
SELECT
    month_end, HighRisk,
    count(*) AS account_count,
    sum(mrr::DECIMAL(18, 2))::DOUBLE AS mrr,
    count(*) FILTER (cancels) AS cancelled,
    cancelled / account_count * 100 AS cancel_pct
FROM flagged
GROUP BY month_end, HighRisk
