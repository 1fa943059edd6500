-- uses: segment_summary
WITH expected AS (
    SELECT
        *,
        nullif(Total * sum(Churned) OVER whole, 0) / sum(Total) OVER whole AS to_churn,
        nullif(Total * sum(Retained) OVER whole, 0) / sum(Total) OVER whole AS to_stay
    FROM segment_summary
    WINDOW whole AS (PARTITION BY SegmentType)
)
SELECT
    SegmentType,
    count(*) FILTER (Total > 0) AS segment_count,
    sum(Total)::BIGINT AS account_count,
    greatest(segment_count - 1, 0) AS degrees_of_freedom,
    if(segment_count > 1, sum((Churned - to_churn) ** 2 / to_churn + (Retained - to_stay) ** 2 / to_stay), NULL)
        AS chi_square,
    sqrt(chi_square / account_count) AS cramers_v
FROM expected
GROUP BY SegmentType
