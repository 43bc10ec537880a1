-- Each course that a user other than a test account has in progress or completed.
-- uses: course_memberships
SELECT external_id, course, bool_or(is_in_progress) AS is_in_progress,
    bool_or(is_completed) AS is_completed
FROM course_memberships JOIN users ON _id = external_id
WHERE is_test IS NOT TRUE AND course IS NOT NULL AND (is_in_progress OR is_completed)
GROUP BY ALL
