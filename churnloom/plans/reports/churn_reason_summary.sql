SELECT
    lower(regexp_replace(reason_code, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS reason_code,
    count(*) AS Events,
    round_even(sum(refund)::DOUBLE / count(refund) * 100, 0) / 100 AS AvgRefund,
    round_even(coalesce(sum(refund), 0)::DOUBLE * 100, 0) / 100 AS TotalRefund,
    count(*) FILTER (is_reactivation) AS Reactivations,
    count(*) FILTER (preceding_upgrade_flag) AS PrecededByUpgrade,
    count(*) FILTER (preceding_downgrade_flag) AS PrecededByDowngrade
FROM (SELECT *, try_cast(refund_amount_usd AS DECIMAL(18, 6)) AS refund FROM churn_events)
WHERE reason_code IS NOT NULL
GROUP BY 1
