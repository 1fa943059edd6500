-- uses: cohort_retention
WITH dated AS (FROM cohort_retention WHERE signup_month <> 'NaT' AND RetentionRate_pct IS NOT NULL)
SELECT
    signup_month,
    RetentionRate_pct,
    signup_month IN (SELECT signup_month FROM dated ORDER BY RetentionRate_pct, 1 LIMIT 1) AS is_lowest,
    signup_month IN (SELECT signup_month FROM dated ORDER BY RetentionRate_pct DESC, 1 LIMIT 1) AS is_highest
FROM cohort_retention
