-- uses: newest_applications
SELECT business_line, stage_name, count(*) AS n_users,
    count(*) / sum(count(*)) OVER (PARTITION BY business_line) AS share,
    median(DATE '2025-10-28' - updated_at::DATE)::DOUBLE AS median_wait_days
FROM newest_applications JOIN users ON _id = external_id
WHERE is_test IS NOT TRUE AND funnel_stage IS NOT NULL
GROUP BY business_line, stage_name
