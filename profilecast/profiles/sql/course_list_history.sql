-- uses: running_days
WITH lists AS (
    SELECT external_id, as_of_date, to_json(list_sort(list(DISTINCT course)))::VARCHAR AS courses
    FROM running_days
    WHERE course IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT *, as_of_date - (row_number() OVER by_date)::INT AS run
    FROM lists
    WINDOW by_date AS (PARTITION BY external_id, courses ORDER BY as_of_date)
)
SELECT external_id, min(as_of_date) AS valid_from, max(as_of_date) AS valid_to,
    courses AS in_progress_business
FROM runs
GROUP BY external_id, courses, run
