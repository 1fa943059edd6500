-- Cleaned subscription rows: those of the source table, which have no update_id, and those of its change feed.
WITH stripped AS (
    SELECT
        nullif(regexp_replace(COLUMNS(['subscription_id', 'account_id', 'start_date', 'end_date',
                                       'plan_tier', 'billing_frequency']),
                              '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''),
        * EXCLUDE (subscription_id, account_id, start_date, end_date, plan_tier, billing_frequency)
    FROM (FROM subscriptions UNION ALL BY NAME FROM subscription_updates)
)
SELECT
    subscription_id,
    account_id,
    try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS start_date,
    try_cast(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS end_date,
    array_to_string([upper(run[1]) || lower(run[2:])
                     FOR run IN regexp_extract_all(plan_tier, '(?s)[\p{Lu}\p{Ll}]+|.')], '') AS plan_tier,
    seats,
    if(isnan(mrr_amount), NULL, mrr_amount) AS mrr_amount,
    if(isnan(arr_amount), NULL, arr_amount) AS arr_amount,
    is_trial, upgrade_flag, downgrade_flag, churn_flag,
    lower(billing_frequency) AS billing_frequency,
    auto_renew_flag, update_id, changed_at,
    coalesce(is_deleted, false) AS is_deleted
FROM stripped
