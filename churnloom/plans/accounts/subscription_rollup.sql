-- uses: clean_subscriptions
SELECT
    account_id,
    count(*) AS total_subscriptions,
    count(*) FILTER (churn_flag) AS churned_subscriptions,
    coalesce(sum(mrr_amount::DECIMAL(18, 6)), 0)::DOUBLE AS total_mrr,
    sum(mrr_amount::DECIMAL(18, 6))::DOUBLE / count(mrr_amount) AS avg_mrr,
    coalesce(sum(arr_amount::DECIMAL(18, 6)), 0)::DOUBLE AS total_arr,
    max(tenure_months) AS max_tenure_months,
    sum(tenure_months::DECIMAL(18, 6))::DOUBLE / count(tenure_months) AS avg_tenure_months,
    bool_or(upgrade_flag) AS has_upgraded,
    bool_or(downgrade_flag) AS has_downgraded,
    bool_or(is_trial) AS is_trial,
    count(*) FILTER (auto_renew_flag) AS auto_renew_count,
    round_even(churned_subscriptions / total_subscriptions * 1000, 0) / 1000 AS sub_churn_rate
FROM clean_subscriptions
GROUP BY account_id
