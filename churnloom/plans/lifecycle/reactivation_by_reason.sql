-- uses: clean_churn_events, paying_terms
WITH departures AS (
    SELECT reason_code, min(start_date - churn_date) FILTER (start_date - churn_date BETWEEN 1 AND 180) AS gap
    FROM clean_churn_events LEFT JOIN paying_terms USING (account_id)
    WHERE reason_code IS NOT NULL AND churn_date <= DATE '2024-09-01'
    GROUP BY account_id, churn_date, reason_code
    HAVING count(*) FILTER (start_date <= churn_date AND churn_date < stop_date) = 0
)
SELECT
    reason_code, count(*) AS departures, count(gap) AS won_back,
    count(gap) / count(*) * 100 AS won_back_pct, median(gap::DOUBLE) AS median_gap_days
FROM departures
GROUP BY reason_code
