-- uses: stream_daily_feature_usage
WITH measured AS (
    SELECT
        feature_name, usage_date, usage_events, beta_events,
        (SELECT if(max(d.usage_date - o.usage_date) >= 28,
                   sum(if(d.usage_date - o.usage_date BETWEEN 1 AND 28, o.usage_events, 0)) / 28, NULL)
         FROM stream_daily_feature_usage o WHERE o.feature_name = d.feature_name) AS baseline
    FROM stream_daily_feature_usage d
)
SELECT *, (usage_events >= 10 AND usage_events > 3 * baseline) IS TRUE AS is_spike FROM measured
