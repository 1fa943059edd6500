-- uses: core_metrics, segment_summary, engagement_comparison, churn_reason_summary
SELECT 'core_metrics' AS report, Metric AS row_label, 'Value' AS measure, "Value" AS "value" FROM core_metrics
UNION ALL
SELECT 'segment_summary', SegmentType || '|' || SegmentValue, measure, amount
FROM segment_summary UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (SegmentType, SegmentValue))))
UNION ALL
SELECT 'engagement_comparison', Metric, measure, amount
FROM engagement_comparison UNPIVOT INCLUDE NULLS (amount FOR measure IN (Retained, Churned))
UNION ALL
SELECT 'churn_reason_summary', reason_code, measure, amount
FROM churn_reason_summary UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (reason_code))))
