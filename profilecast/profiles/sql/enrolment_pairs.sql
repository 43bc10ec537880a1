-- By brute force, every course that a mart row could yield, with the conditions that it meets.
-- uses: accepted_statuses
SELECT 'kdt' AS business_line, online_user_id AS external_id, marketingRoundTitle AS course,
    round_start_date AS starts_at, round_end_date AS ends_at,
    abs(round_start_date::DATE - a."round".startDate::DATE) AS gap_days,
    in_mart.is_enrolled AND in_application.is_enrolled AS is_enrolled,
    online_user_id IN (SELECT user_id FROM override_users) AS is_listed
FROM kdt_mart
JOIN kdt_applicants AS a ON online_user_id = a."user".onlineUserId
JOIN accepted_statuses AS in_mart
    ON in_mart.source_column = 'kdt_mart.status' AND in_mart.status = kdt_mart.status
JOIN accepted_statuses AS in_application
    ON in_application.source_column = 'kdt_applicants.funnel.context.title'
    AND in_application.status = a.funnel.context.title
UNION ALL
SELECT 'hh', online_user_id, product_title || ' ' || round_title,
    round_start_date, round_end_date, 0, true, false
FROM hh_mart
JOIN accepted_statuses ON source_column = 'hh_mart.funnel_status' AND status = funnel_status
WHERE online_user_id IS NOT NULL
