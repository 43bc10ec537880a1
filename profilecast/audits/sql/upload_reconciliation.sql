-- uses: clean_upload_fields, user_contact_fields
WITH file AS (
    SELECT DISTINCT ON (external_id) * FROM clean_upload_fields
    WHERE external_id IS NOT NULL
    ORDER BY external_id, row_no DESC
), account AS (
    SELECT external_id, is_marketing, true AS is_there,
        regexp_replace(email, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
            AS email,
        regexp_replace(regexp_replace(phone, '^010', '+8210'), '^82', '+82') AS phone
    FROM user_contact_fields
)
SELECT external_id,
    CASE WHEN row_no IS NULL THEN 'account_only' WHEN is_there THEN 'both' ELSE 'file_only' END
        AS presence,
    row_no,
    CASE presence WHEN 'both' THEN ifnull(file.email != account.email, file.email IS NOT NULL) END
        AS email_differs,
    CASE presence WHEN 'both' THEN ifnull(file.phone != account.phone, file.phone IS NOT NULL) END
        AS phone_differs,
    CASE presence WHEN 'both' THEN file.is_marketing IS TRUE AND account.is_marketing IS NOT TRUE END
        AS unbacked_consent
FROM file FULL JOIN account USING (external_id)
