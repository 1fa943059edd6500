-- uses: master_accounts
WITH tenure_groups(TenureGroup, sort_order) AS (
    VALUES ('0-3 Months', 1), ('4-6 Months', 2), ('7-12 Months', 3), ('13-24 Months', 4), ('24+ Months', 5)
)
SELECT TenureGroup, sort_order, avg(is_churned::INTEGER) * 100 AS churn_rate_pct
FROM tenure_groups LEFT JOIN master_accounts USING (TenureGroup)
GROUP BY ALL
