-- uses: clean_accounts, clean_subscriptions
WITH trials AS (
    SELECT account_id, min(start_date) AS trial_day FROM clean_subscriptions WHERE is_trial GROUP BY account_id
), outcomes AS (
    SELECT
        account_id,
        min(start_date - trial_day)
            FILTER (mrr_amount > 0 AND is_trial IS NOT TRUE AND start_date - trial_day BETWEEN 0 AND 30) AS wait
    FROM trials JOIN clean_subscriptions USING (account_id)
    WHERE trial_day <= DATE '2025-01-29'
    GROUP BY account_id
)
SELECT
    referral_source, plan_tier, count(*) AS trials, count(wait) AS converted,
    count(wait) / count(*) * 100 AS conversion_pct, avg(wait) AS avg_days_to_convert
FROM clean_accounts JOIN outcomes USING (account_id)
WHERE referral_source IS NOT NULL AND plan_tier IS NOT NULL
GROUP BY ALL
