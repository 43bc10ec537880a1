-- The courses that each user has in progress or completed on the report date.
-- uses: enrolment_pairs
SELECT external_id, course,
    is_enrolled AND (gap_days = 0 OR is_listed)
        AND starts_at < '2025-10-28' AND ends_at > '2025-10-28' AS is_in_progress,
    gap_days = 0 AND ends_at < '2025-10-28' AS is_completed
FROM enrolment_pairs
