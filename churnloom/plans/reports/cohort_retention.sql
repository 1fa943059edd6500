-- uses: signup_cohorts
SELECT * EXCLUDE (signup_quarter) FROM signup_cohorts WHERE signup_month IS NOT NULL
