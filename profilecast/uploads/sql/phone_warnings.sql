-- uses: clean_upload_fields
SELECT row_no, coalesce(email, external_id) AS identifier, phone
FROM clean_upload_fields
WHERE NOT regexp_full_match(phone, '\+[1-9]\p{Nd}{1,14}\n?')
