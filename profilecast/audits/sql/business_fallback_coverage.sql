-- uses: signup_business, application_history
SELECT CASE WHEN signup.business IS NOT NULL THEN 'signup'
        WHEN external_id IS NOT NULL THEN 'application' ELSE 'none' END AS origin,
    ifnull(signup.business, first_applied_business) AS business,
    count(*) AS n_users, count(*) / (SELECT count(*) FROM users) AS share
FROM users
LEFT JOIN signup_business AS signup ON user_id = _id
LEFT JOIN application_history ON external_id = _id
GROUP BY 1, 2
