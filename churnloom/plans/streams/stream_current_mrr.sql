-- uses: subscription_upsert
SELECT
    coalesce(plan_tier, '(none)') AS plan_tier,
    count(*) AS paying_subscriptions,
    coalesce(sum(seats), 0)::BIGINT AS total_seats,
    round_even(sum(mrr_amount::DECIMAL(18, 6))::DOUBLE * 100, 0) / 100 AS mrr
FROM subscription_upsert
WHERE mrr_amount > 0 AND start_date <= DATE '2025-06-01' AND (end_date IS NULL OR end_date > DATE '2025-06-01')
GROUP BY ALL
