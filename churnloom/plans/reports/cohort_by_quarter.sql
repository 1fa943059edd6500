-- uses: signup_cohorts
SELECT * EXCLUDE (signup_month, AvgMRR, AvgEngagement, MRRLost) FROM signup_cohorts WHERE signup_quarter IS NOT NULL
