-- The rows of both card sources that have a user.
SELECT * FROM (
    SELECT 'mart' AS source, online_user_id AS external_id,
        has_card_yn IS NOT DISTINCT FROM 'true' AS shows_card
    FROM kdt_mart
    UNION ALL
    SELECT 'registry', user_id, status IS NOT DISTINCT FROM 'has_card' FROM card_status
)
WHERE external_id IS NOT NULL
