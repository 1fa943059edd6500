-- uses: churn_reason_summary
SELECT reason_code, Events, Events / sum(Events) OVER () * 100 AS share_pct FROM churn_reason_summary
