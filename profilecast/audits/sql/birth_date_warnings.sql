-- uses: clean_upload_fields
SELECT row_no, dob, CASE
    WHEN NOT regexp_full_match(dob, '\d{4}-\d\d-\d\d') THEN 'malformed'
    WHEN try_cast(dob AS DATE) IS NULL THEN 'no_such_day'
    WHEN dob NOT BETWEEN '1900-01-01' AND '2025-10-28' THEN 'implausible'
END AS problem
FROM clean_upload_fields
WHERE dob IS NOT NULL AND problem IS NOT NULL
