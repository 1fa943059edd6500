-- uses: clean_support_tickets
WITH cases AS (
    SELECT DISTINCT ticket_id, submitted_at, closed_at, priority
    FROM clean_support_tickets
    WHERE submitted_at IS NOT NULL AND priority IS NOT NULL AND (closed_at < submitted_at) IS NOT TRUE
), days AS (
    SELECT
        priority,
        unnest((SELECT generate_series(min(submitted_at)::DATE, max(coalesce(closed_at, submitted_at))::DATE,
                                       INTERVAL 1 DAY) FROM cases))::DATE AS report_date
    FROM cases
    GROUP BY priority
)
SELECT
    priority,
    report_date,
    count(*) FILTER (submitted_at::DATE = report_date) AS opened,
    count(*) FILTER (closed_at::DATE = report_date) AS closed,
    count(*) FILTER (submitted_at::DATE <= report_date AND (closed_at::DATE <= report_date) IS NOT TRUE) AS backlog
FROM days JOIN cases USING (priority)
GROUP BY ALL
