-- uses: user_profile
SELECT grouping(business, is_marketing, has_card)::INT AS rollup_mask,
    business, is_marketing, has_card,
    count(*) AS n_users,
    count(*) FILTER (email LIKE '%@%') AS n_email,
    count(*) FILTER (regexp_full_match(
        regexp_replace(regexp_replace(phone, '^010', '+8210'), '^82', '+82'),
        '\+[1-9]\p{Nd}{1,14}\n?'
    )) AS n_phone
FROM user_profile
WHERE NOT is_test
GROUP BY CUBE (business, is_marketing, has_card)
HAVING n_users > 0
