-- uses: course_memberships
SELECT external_id, to_json(list_sort(list_distinct(list(course))))::VARCHAR AS in_progress_business
FROM course_memberships
WHERE is_in_progress
GROUP BY ALL
