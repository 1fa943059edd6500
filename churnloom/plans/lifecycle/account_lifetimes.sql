-- uses: clean_accounts, clean_churn_events
-- Each account's days from signup to its first cancellation or, without one, to 2025-03-01.
SELECT
    a.account_id,
    referral_source,
    year(signup_date) || 'Q' || quarter(signup_date) AS signup_quarter,
    (coalesce(min(churn_date), DATE '2025-03-01') - signup_date)::INTEGER AS age_days,
    count(churn_date) > 0 AS has_churned
FROM clean_accounts a
LEFT JOIN clean_churn_events e ON e.account_id = a.account_id AND churn_date BETWEEN signup_date AND DATE '2025-03-01'
WHERE signup_date <= DATE '2025-03-01'
GROUP BY a.account_id, referral_source, signup_date
