-- uses: course_memberships
SELECT external_id, to_json(list_sort(list_distinct(list(course))))::VARCHAR AS completed_business
FROM course_memberships
WHERE is_completed
GROUP BY ALL
