-- uses: user_contact_fields
WITH RECURSIVE contact_keys AS (
    SELECT external_id, translate(
        regexp_replace(email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS contact_key
    FROM user_contact_fields
    WHERE contains(email, '@')
    UNION ALL
    SELECT external_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM user_contact_fields
    WHERE length(digits) >= 8
), usable AS (
    FROM contact_keys QUALIFY count(*) OVER (PARTITION BY contact_key) <= 10
), links AS (
    SELECT a.external_id AS here, b.external_id AS there
    FROM usable AS a JOIN usable AS b USING (contact_key)
), reached(external_id, other) AS (
    SELECT _id, _id FROM users
    UNION
    SELECT external_id, there FROM reached JOIN links ON other = here
)
SELECT external_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
