-- The usage log after row-by-row cleaning, before its error counts are capped.
WITH stripped AS (
    SELECT
        nullif(regexp_replace(COLUMNS(['usage_id', 'subscription_id', 'usage_date', 'feature_name']),
                              '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''),
        usage_count, usage_duration_secs, error_count, is_beta_feature
    FROM feature_usage
)
SELECT * REPLACE (
    try_cast(regexp_extract(usage_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS usage_date,
    lower(feature_name) AS feature_name
)
FROM stripped
