-- uses: segment_members
-- Every signup month broken down by every segmentation.
SELECT
    signup_month,
    SegmentValue,
    count(*) FILTER (is_churned) AS Churned,
    count(is_churned) AS Total,
    Total - Churned AS Retained,
    round_even(Churned / nullif(Total, 0) * 100 * 100, 0) / 100 AS ChurnRate_pct,
    round_even((100 - ChurnRate_pct) * 100, 0) / 100 AS RetentionRate_pct,
    round_even(sum(avg_mrr)::DOUBLE / count(avg_mrr) * 100, 0) / 100 AS AvgMRR,
    round_even(sum(CLV)::DOUBLE / count(CLV) * 100, 0) / 100 AS AvgCLV,
    SegmentType
FROM segment_members
GROUP BY signup_month, SegmentType, SegmentValue
