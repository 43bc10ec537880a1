-- The user id of every row of every source.
SELECT 'events_a' AS source_table, user_id FROM events_a
UNION ALL SELECT 'events_b', user_id FROM events_b
UNION ALL SELECT 'card_status', user_id FROM card_status
UNION ALL SELECT 'kdt_applicants', a."user".onlineUserId FROM kdt_applicants AS a
UNION ALL SELECT 'hh_applicants', a."user".onlineUserId FROM hh_applicants AS a
UNION ALL SELECT 'kdt_mart', online_user_id FROM kdt_mart
UNION ALL SELECT 'hh_mart', online_user_id FROM hh_mart
