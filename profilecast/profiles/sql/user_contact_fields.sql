SELECT _id AS external_id, name AS first_name, birthyear, birthday,
    country_code || if(country_code = '+82' AND phone LIKE '0%', phone[2:], phone) AS phone,
    email, 'active' AS user_type, marketing AS is_marketing,
    coalesce(created_at::DATE, last_login_at::DATE, marketing_date::DATE) AS signup_date,
    is_test IS TRUE AS is_test
FROM users
