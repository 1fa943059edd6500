-- uses: clean_accounts
-- One row per dated account and month end from its signup through February 2025.
SELECT
    account_id,
    signup_date,
    last_day(unnest(range(date_trunc('month', signup_date), DATE '2025-03-01', INTERVAL 1 MONTH))) AS month_end
FROM clean_accounts
