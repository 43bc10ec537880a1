-- uses: signups
SELECT user_id, business FROM signups
