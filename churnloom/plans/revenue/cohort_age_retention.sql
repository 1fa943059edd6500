-- uses: account_months, month_end_payments
SELECT
    strftime(signup_date, '%Y-%m') AS signup_month,
    date_diff('month', signup_date, month_end)::INTEGER AS age_months,
    count(DISTINCT account_id) AS cohort_size,
    count(DISTINCT p.account_id) AS paying_accounts,
    paying_accounts / cohort_size * 100 AS retention_pct
FROM account_months LEFT JOIN month_end_payments p USING (account_id, month_end)
GROUP BY 1, 2
