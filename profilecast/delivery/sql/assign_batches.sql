-- uses: clean_upload_fields
SELECT row_no, earlier // 50 + 1 AS batch_no, (earlier % 50 + 1)::INT AS record_no
FROM (SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS earlier FROM clean_upload_fields)
