-- Cleaned account rows: those of the source table, which have no update_id, and those of its change feed.
WITH stripped AS (
    SELECT
        nullif(regexp_replace(COLUMNS(['account_id', 'account_name', 'industry', 'country',
                                       'signup_date', 'referral_source', 'plan_tier']),
                              '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''),
        seats, is_trial, churn_flag, update_id, changed_at, is_deleted
    FROM (FROM accounts UNION ALL BY NAME FROM account_updates)
)
SELECT
    account_id,
    account_name,
    array_to_string([upper(run[1]) || lower(run[2:])
                     FOR run IN regexp_extract_all(industry, '(?s)[\p{Lu}\p{Ll}]+|.')], '') AS industry,
    upper(country) AS country,
    try_cast(regexp_extract(signup_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS signup_date,
    lower(referral_source) AS referral_source,
    array_to_string([upper(run[1]) || lower(run[2:])
                     FOR run IN regexp_extract_all(plan_tier, '(?s)[\p{Lu}\p{Ll}]+|.')], '') AS plan_tier,
    seats, is_trial, churn_flag, update_id, changed_at,
    coalesce(is_deleted, false) AS is_deleted
FROM stripped
