-- uses: learner_courses, course_learner_counts
WITH pairs AS (
    SELECT done.course AS completed_course, doing.course AS next_course, count(*) AS n_users
    FROM learner_courses AS done JOIN learner_courses AS doing USING (external_id)
    WHERE done.is_completed AND doing.is_in_progress AND done.course != doing.course
    GROUP BY ALL
)
SELECT completed_course,
    (row_number() OVER by_size)::INT AS place,
    next_course, pairs.n_users, pairs.n_users / n_completed AS share
FROM pairs JOIN course_learner_counts ON course_name = completed_course
WINDOW by_size AS (PARTITION BY completed_course ORDER BY pairs.n_users DESC, next_course)
QUALIFY place <= 3
