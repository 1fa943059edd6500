WITH flagged AS (SELECT account_id FROM accounts WHERE churn_flag),
     logged AS (SELECT account_id, count(*) AS events FROM churn_events GROUP BY account_id)
SELECT
    (SELECT count(*) FROM flagged) AS flagged_accounts,
    (SELECT count(*) FROM logged) AS logged_accounts,
    (SELECT count(*) FROM churn_events) AS log_rows,
    (SELECT count(*) FROM logged WHERE events > 1) AS repeat_accounts,
    (SELECT count(*) FROM flagged ANTI JOIN logged USING (account_id)) AS flagged_not_logged,
    (SELECT count(*) FROM logged ANTI JOIN flagged USING (account_id)) AS logged_not_flagged
