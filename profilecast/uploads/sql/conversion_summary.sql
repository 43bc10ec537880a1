-- uses: clean_upload_fields, upload_rejects, phone_warnings
SELECT (SELECT count(*) FROM upload_rows) AS rows_read,
    (SELECT count(*) FROM clean_upload_fields) AS rows_valid,
    (SELECT count(*) FROM upload_rejects) AS rows_rejected,
    (SELECT count(*) FROM phone_warnings) AS phone_warnings
