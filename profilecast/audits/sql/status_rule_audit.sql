-- uses: accepted_statuses
WITH stored AS (
    SELECT 'kdt_mart.status' AS source_column, status AS raw_value FROM kdt_mart
    UNION ALL SELECT 'kdt_applicants.funnel.context.title', funnel.context.title FROM kdt_applicants
    UNION ALL SELECT 'hh_mart.funnel_status', funnel_status FROM hh_mart
    UNION ALL SELECT 'kdt_mart.has_card_yn', has_card_yn FROM kdt_mart
    UNION ALL SELECT 'card_status.status', status FROM card_status
), counted AS (
    SELECT *, count(*) AS n_rows FROM stored WHERE raw_value IS NOT NULL GROUP BY ALL
)
SELECT source_column, raw_value, n_rows, bool_or(raw_value = status) AS accepted,
    NOT bool_or(raw_value = status) AND bool_or(
        regexp_replace(lower(nfc_normalize(raw_value)), '[\pZ\t-\r\x85]', '', 'g')
        = replace(lower(status), ' ', '')
    ) AS near_miss
FROM counted JOIN accepted_statuses USING (source_column)
GROUP BY ALL
