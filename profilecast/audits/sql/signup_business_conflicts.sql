-- uses: signups
SELECT user_id, count(DISTINCT business) AS n_businesses, max(business) AS chosen_business,
    first(business ORDER BY event_time NULLS LAST, business) AS earliest_business,
    chosen_business != earliest_business AS differs
FROM signups
WHERE user_id IS NOT NULL AND business IS NOT NULL
GROUP BY user_id
HAVING n_businesses > 1
