-- uses: source_user_ids
SELECT sources.source_table, count(ids.source_table) AS n_rows,
    count(ids.source_table) - count(user_id) AS null_id_rows,
    count(user_id) FILTER (_id IS NULL) AS unknown_id_rows,
    count(DISTINCT user_id) FILTER (_id IS NULL) AS unknown_ids,
    count(DISTINCT _id) AS matched_users
FROM unnest([
    'events_a', 'events_b', 'card_status', 'kdt_applicants', 'hh_applicants', 'kdt_mart', 'hh_mart'
]) AS sources(source_table)
LEFT JOIN source_user_ids AS ids ON ids.source_table = sources.source_table
LEFT JOIN users ON _id = user_id
GROUP BY ALL
