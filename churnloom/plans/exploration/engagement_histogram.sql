-- uses: master_accounts
WITH ranges AS (
    SELECT
        is_churned,
        min(engagement_score) - if(count(DISTINCT engagement_score) = 1, 0.5, 0) AS low,
        max(engagement_score) + if(count(DISTINCT engagement_score) = 1, 0.5, 0) AS high,
        unnest(range(30))::INTEGER AS bin_index
    FROM master_accounts
    WHERE is_churned IS NOT NULL
    GROUP BY is_churned
), bins AS (
    SELECT
        is_churned,
        bin_index,
        low + bin_index * ((high - low) / 30) AS bin_start,
        coalesce(lead(bin_start) OVER (PARTITION BY is_churned ORDER BY bin_index), high) AS bin_end
    FROM ranges
)
SELECT
    bins.*,
    count(*) FILTER (engagement_score >= bin_start AND (engagement_score < bin_end OR bin_index = 29))
        AS account_count
FROM bins JOIN master_accounts USING (is_churned)
GROUP BY ALL
