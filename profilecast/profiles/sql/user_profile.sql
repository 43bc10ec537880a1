-- uses: user_contact_fields, signup_business, application_history, active_courses
-- uses: completed_courses, latest_stage_embedded, latest_stage_lookup, card_ownership
SELECT account.* EXCLUDE (is_test),
    ifnull(business, first_applied_business) AS business,
    ifnull(COLUMNS('^(applied|in_progress|completed)_business$'), '[]'),
    is_test,
    ifnull(COLUMNS('_funnel_stage$'), '{}'),
    has_card IS TRUE AS has_card
FROM user_contact_fields AS account
LEFT JOIN signup_business ON user_id = external_id
LEFT JOIN application_history USING (external_id)
LEFT JOIN active_courses USING (external_id)
LEFT JOIN completed_courses USING (external_id)
LEFT JOIN latest_stage_embedded USING (external_id)
LEFT JOIN latest_stage_lookup USING (external_id)
LEFT JOIN card_ownership USING (external_id)
