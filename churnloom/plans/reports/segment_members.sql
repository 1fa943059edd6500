-- uses: master_accounts
-- One row per account and segmentation in which it has a value.
UNPIVOT (
    SELECT
        signup_month, is_churned, avg_mrr::DECIMAL(38, 9) AS avg_mrr, CLV::DECIMAL(18, 2) AS CLV,
        plan_tier AS "By Plan Tier", TenureGroup AS "By Tenure Group", industry AS "By Industry",
        country AS "By Country", EngagementTier AS "By Engagement Tier", RevenueTier AS "By Revenue Tier",
        referral_source AS "By Referral Source"
    FROM master_accounts
) ON COLUMNS('^By ') INTO NAME SegmentType VALUE SegmentValue
