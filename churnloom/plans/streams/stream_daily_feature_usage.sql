-- uses: usage_rows
SELECT
    usage_date,
    feature_name,
    count(*) AS usage_events,
    count(*) FILTER (is_beta_feature) AS beta_events,
    coalesce(sum(usage_count), 0)::BIGINT AS total_usage_count,
    coalesce(sum(usage_duration_secs), 0)::BIGINT AS total_duration_secs,
    coalesce(sum(error_count), 0)::BIGINT AS total_errors
FROM usage_rows
WHERE usage_date IS NOT NULL AND feature_name IS NOT NULL
GROUP BY ALL
