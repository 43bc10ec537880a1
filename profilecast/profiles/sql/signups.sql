-- Every signup event with its business.
-- uses: logged_events
SELECT source_table, event_id, user_id, event_time, received_at,
    CASE event_type
        WHEN 'scc_signup_completed' THEN 'sc'
        WHEN 'nbc_signup_completed' THEN 'kdt'
        WHEN 'hh_signup_completed' THEN 'hh'
        WHEN 'signup_completed' THEN nullif(properties ->> '$.brand', '')
        ELSE nullif(properties ->> '$.business', 'sc')
    END AS business
FROM logged_events
WHERE CASE source_table
    WHEN 'events_a' THEN regexp_full_match(event_type, '(scc_|nbc_|hh_)?signup_completed')
    ELSE event_type = 'main_signup_join_completed'
END
