-- uses: enrolment_pairs
SELECT external_id, min(gap_days)::INT AS min_gap_days,
    count(DISTINCT course) AS n_courses, is_listed
FROM enrolment_pairs
WHERE business_line = 'kdt' AND is_enrolled AND starts_at < '2025-10-28' AND ends_at > '2025-10-28'
GROUP BY ALL
HAVING min_gap_days IS DISTINCT FROM 0
