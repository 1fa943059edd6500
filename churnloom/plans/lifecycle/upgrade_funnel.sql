-- uses: clean_accounts, clean_subscriptions
WITH payments AS (
    SELECT *, start_date - min(start_date) OVER (PARTITION BY account_id) AS days_in
    FROM clean_subscriptions
    WHERE mrr_amount > 0 AND start_date IS NOT NULL
), payers AS (
    SELECT
        account_id,
        min(days_in) FILTER (upgrade_flag AND days_in > 0) AS wait,
        bool_or(upgrade_flag AND days_in > 0 AND plan_tier = 'Enterprise') AS at_top
    FROM payments
    GROUP BY account_id
)
SELECT
    industry, count(*) AS signed_up, count(payers.account_id) AS paid, count(wait) AS upgraded,
    count(*) FILTER (at_top) AS reached_enterprise, median(wait::DOUBLE) AS median_days_to_upgrade
FROM clean_accounts LEFT JOIN payers USING (account_id)
WHERE industry IS NOT NULL
GROUP BY industry
