-- By brute force, every date up to the report date on which an enrolment is in progress.
-- uses: enrolment_pairs
SELECT business_line, external_id, course, midnight::DATE AS as_of_date
FROM (
    SELECT *, unnest(generate_series(
        starts_at::DATE::TIMESTAMP, least(ends_at, TIMESTAMP '2025-10-28'), INTERVAL 1 DAY
    )) AS midnight
    FROM enrolment_pairs
    WHERE is_enrolled AND (gap_days = 0 OR is_listed)
)
WHERE starts_at < midnight AND ends_at > midnight
