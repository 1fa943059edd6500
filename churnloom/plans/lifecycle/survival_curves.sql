-- uses: account_lifetimes
WITH steps AS (
    SELECT
        signup_quarter,
        age_days,
        (SELECT count(*) FROM account_lifetimes o
         WHERE o.signup_quarter = l.signup_quarter AND o.age_days >= l.age_days) AS at_risk,
        count(*) AS churned
    FROM account_lifetimes l
    WHERE has_churned
    GROUP BY signup_quarter, age_days
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY signup_quarter ORDER BY age_days) AS survival FROM steps
