-- uses: clean_subscriptions
-- One row per subscription and month end, through February 2025, on which it pays.
WITH months AS (
    SELECT
        *,
        last_day(unnest(range(date_trunc('month', start_date), DATE '2025-03-01', INTERVAL 1 MONTH))) AS month_end
    FROM clean_subscriptions
)
SELECT account_id, month_end, plan_tier, mrr_amount::DECIMAL(18, 6) AS amount
FROM months
WHERE mrr_amount > 0 AND (end_date IS NULL OR end_date > month_end)
