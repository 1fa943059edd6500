-- uses: account_features
WITH RECURSIVE holdings AS (
    SELECT DISTINCT account_id, churn_flag, NULL::VARCHAR AS feature_set, 0 AS set_size, '' AS last_name
    FROM account_features
    UNION ALL
    SELECT h.account_id, h.churn_flag, concat_ws('+', feature_set, feature_name), set_size + 1, feature_name
    FROM holdings h JOIN account_features f ON f.account_id = h.account_id AND feature_name > last_name
    QUALIFY 10 * count(*) OVER (PARTITION BY feature_set, feature_name)
        >= (SELECT count(DISTINCT account_id) FROM account_features)
)
SELECT feature_set, set_size, count(*) AS account_count, count(*) FILTER (churn_flag) AS churned
FROM holdings
WHERE set_size > 0
GROUP BY ALL
