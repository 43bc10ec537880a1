-- uses: applications
SELECT external_id,
    to_json(list_sort(list(DISTINCT business_line)))::VARCHAR AS applied_business,
    min(business_line) AS first_applied_business
FROM applications
GROUP BY ALL
