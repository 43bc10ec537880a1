-- uses: upload_cells
WITH identifiers AS (
    SELECT row_no, nullif(regexp_replace(
        COLUMNS('^(email|external_id)$'),
        '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
    ), '')
    FROM upload_cells
), flag_words AS (
    SELECT row_no, lower(trim(COLUMNS('^(is_marketing|is_test|has_card)$'), ' ')) FROM upload_cells
), flags AS (
    SELECT row_no, NOT regexp_full_match(
        COLUMNS(* EXCLUDE (row_no)), 'false|f|no|n|[-+]?(0*\.?0+|0+\.)(e[-+]?\d+)?'
    )
    FROM flag_words
)
SELECT row_no, identifiers.email, identifiers.external_id, first_name,
    regexp_replace(regexp_replace(phone, '^010', '+8210'), '^82', '+82') AS phone,
    user_type, flags.is_marketing, signup_date, business, flags.is_test,
    kdt_funnel_stage, hh_funnel_stage, flags.has_card,
    birthyear || '-' || birthday[:2] || '-' || birthday[3:] AS dob
FROM upload_cells JOIN identifiers USING (row_no) JOIN flags USING (row_no)
WHERE coalesce(identifiers.email, identifiers.external_id) IS NOT NULL
