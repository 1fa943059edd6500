-- uses: clean_churn_events, clean_subscriptions
WITH audited AS (
    SELECT
        *,
        EXISTS (FROM clean_subscriptions s WHERE s.account_id = e.account_id AND upgrade_flag
                AND churn_date - start_date BETWEEN 0 AND 90) AS upgrade_found,
        EXISTS (FROM clean_subscriptions s WHERE s.account_id = e.account_id AND downgrade_flag
                AND churn_date - start_date BETWEEN 0 AND 90) AS downgrade_found,
        churn_date > min(churn_date) OVER (PARTITION BY account_id) AS earlier_churn_found
    FROM clean_churn_events e
    WHERE churn_date IS NOT NULL
)
SELECT
    churn_event_id, account_id, churn_date, upgrade_found, downgrade_found, earlier_churn_found,
    upgrade_found = (preceding_upgrade_flag IS TRUE) AND downgrade_found = (preceding_downgrade_flag IS TRUE)
        AND earlier_churn_found = (is_reactivation IS TRUE) AS flags_agree
FROM audited
