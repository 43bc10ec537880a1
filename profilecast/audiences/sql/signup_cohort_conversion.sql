-- uses: user_profile, signup_business
SELECT date_trunc('month', signup_date)::DATE AS signup_month, signup_business.business,
    count(*) AS n_users,
    count(*) FILTER (applied_business LIKE '%kdt%') AS n_applied_kdt,
    count(*) FILTER (applied_business LIKE '%hh%') AS n_applied_hh,
    count(*) FILTER (in_progress_business != '[]' OR completed_business != '[]') AS n_enrolled,
    count(*) FILTER (completed_business != '[]') AS n_completed,
    n_enrolled / n_users AS enrolment_rate
FROM user_profile LEFT JOIN signup_business ON user_id = external_id
WHERE NOT is_test AND signup_date IS NOT NULL
GROUP BY 1, 2
