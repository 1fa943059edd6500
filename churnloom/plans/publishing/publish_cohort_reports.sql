-- uses: cohort_retention, cohort_by_quarter, churn_heatmap
SELECT 'cohort_retention' AS report, signup_month AS row_label, measure, amount AS "value"
FROM cohort_retention UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (signup_month))))
UNION ALL
SELECT 'cohort_by_quarter', signup_quarter, measure, amount
FROM cohort_by_quarter UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (signup_quarter))))
UNION ALL
SELECT 'churn_heatmap', plan_tier || '|' || TenureGroup, measure, amount
FROM churn_heatmap UNPIVOT INCLUDE NULLS (amount FOR measure IN (Churned, Total, ChurnRate_pct))
