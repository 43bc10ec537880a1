-- uses: accepted_statuses
WITH marts(business_line, source_column, status, user_id, starts_at, ends_at) AS (
    SELECT 'kdt', 'kdt_mart.status', status, online_user_id, round_start_date, round_end_date
    FROM kdt_mart
    UNION ALL
    SELECT 'hh', 'hh_mart.funnel_status', funnel_status, online_user_id,
        round_start_date, round_end_date
    FROM hh_mart
)
SELECT business_line,
    CASE
        WHEN ends_at < '2025-10-28' THEN 'completed'
        WHEN starts_at IS NULL OR ends_at IS NULL THEN 'undated'
        WHEN TIMESTAMP '2025-10-28' IN (starts_at, ends_at) THEN 'at_midnight'
        WHEN starts_at < '2025-10-28' THEN 'in_progress'
        ELSE 'upcoming'
    END AS timing,
    count(*) AS n_rows, count(*) FILTER (ends_at < starts_at) AS n_reversed
FROM marts JOIN accepted_statuses USING (source_column, status)
WHERE user_id IS NOT NULL
GROUP BY ALL
