-- uses: cohort_segments, retention_trend
SELECT * FROM cohort_segments WHERE signup_month = (SELECT signup_month FROM retention_trend WHERE is_lowest)
