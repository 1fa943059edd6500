-- uses: usage_rows
SELECT
    coalesce(strftime(usage_date, '%Y-%m'), 'quarantine') AS usage_month,
    count(*) AS row_count,
    count(DISTINCT usage_id) AS distinct_ids,
    coalesce(sum(usage_count), 0)::BIGINT AS total_usage_count
FROM (SELECT DISTINCT * FROM usage_rows)
GROUP BY ALL
