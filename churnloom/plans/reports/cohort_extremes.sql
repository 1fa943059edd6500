-- uses: cohort_retention
WITH dated AS (
    SELECT signup_month, TotalAccounts AS Total, RetentionRate_pct
    FROM cohort_retention
    WHERE signup_month <> 'NaT' AND TotalAccounts > 0
)
(SELECT 'lowest' AS extreme, * FROM dated ORDER BY RetentionRate_pct, signup_month LIMIT 3)
UNION ALL
(SELECT 'highest', * FROM dated ORDER BY RetentionRate_pct DESC, signup_month LIMIT 3)
