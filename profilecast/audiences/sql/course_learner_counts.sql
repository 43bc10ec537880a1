-- uses: learner_courses
SELECT course AS course_name, count(*) FILTER (is_in_progress) AS n_in_progress,
    count(*) FILTER (is_completed) AS n_completed, count(*) AS n_users
FROM learner_courses
GROUP BY ALL
