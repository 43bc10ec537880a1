-- uses: signups
SELECT user_id, max(business) AS business FROM signups WHERE user_id IS NOT NULL GROUP BY ALL
