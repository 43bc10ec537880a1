-- uses: card_rows
WITH states AS (
    SELECT external_id, source,
        CASE avg(shows_card::INT) WHEN 1 THEN 'yes' WHEN 0 THEN 'no' ELSE 'mixed' END AS state
    FROM card_rows
    GROUP BY ALL
)
SELECT ifnull(mart.state, 'absent') AS mart_state,
    ifnull(registry.state, 'absent') AS registry_state,
    count(*) AS n_users
FROM (FROM states WHERE source = 'mart') AS mart
FULL JOIN (FROM states WHERE source = 'registry') AS registry USING (external_id)
GROUP BY ALL
