-- uses: clean_upload_fields, parse_list_cells
SELECT row_no,
    max(parsed) FILTER (attribute = 'applied_business') AS applied_business,
    max(parsed) FILTER (attribute = 'in_progress_business') AS in_progress_business,
    max(parsed) FILTER (attribute = 'completed_business') AS completed_business,
    dob
FROM clean_upload_fields LEFT JOIN parse_list_cells USING (row_no)
WHERE row_no IN (SELECT row_no FROM upload_rows ORDER BY row_no LIMIT 5)
GROUP BY ALL
