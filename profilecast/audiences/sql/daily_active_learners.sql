-- uses: running_days
SELECT as_of_date, count(DISTINCT external_id) AS n_learners,
    count(DISTINCT external_id) FILTER (business_line = 'kdt') AS n_kdt,
    count(DISTINCT external_id) FILTER (business_line = 'hh') AS n_hh
FROM running_days
GROUP BY ALL
