-- uses: clean_accounts, month_end_payments
WITH months AS (
    SELECT
        *,
        last_day(unnest(range(date_trunc('quarter', signup_date), DATE '2025-03-01', INTERVAL 1 MONTH))) AS month_end
    FROM clean_accounts
    WHERE referral_source IS NOT NULL
), cohorts AS (
    SELECT
        referral_source,
        year(signup_date) || 'Q' || quarter(signup_date) AS signup_quarter,
        month_end,
        count(DISTINCT account_id) AS cohort_size,
        round_even(coalesce(sum(amount), 0)::DOUBLE * 100, 0) / 100 AS mrr
    FROM months LEFT JOIN month_end_payments USING (account_id, month_end)
    GROUP BY ALL
)
SELECT
    *,
    sum(mrr) OVER (PARTITION BY referral_source, signup_quarter ORDER BY month_end) AS cumulative_revenue,
    cumulative_revenue / cohort_size AS revenue_per_account
FROM cohorts
