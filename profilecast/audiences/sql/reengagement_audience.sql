-- uses: user_profile, applications
SELECT external_id, regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS email,
    applied_business, max(updated_at)::DATE AS last_update
FROM user_profile JOIN applications USING (external_id)
WHERE is_marketing AND NOT is_test AND email LIKE '%@%'
    AND in_progress_business = '[]' AND completed_business = '[]'
GROUP BY ALL
HAVING DATE '2025-10-28' - last_update > 30
