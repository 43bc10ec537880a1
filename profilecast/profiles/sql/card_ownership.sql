-- uses: card_rows
SELECT external_id, bool_or(shows_card) AS has_card FROM card_rows GROUP BY ALL
