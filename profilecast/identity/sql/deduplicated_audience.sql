-- uses: duplicate_account_clusters
WITH members AS (
    FROM duplicate_account_clusters JOIN users ON _id = external_id WHERE is_test IS NOT TRUE
)
SELECT DISTINCT ON (cluster_id) external_id, cluster_id, cluster_size
FROM members
WHERE marketing AND cluster_id NOT IN (SELECT cluster_id FROM members WHERE NOT marketing)
ORDER BY cluster_id, last_login_at DESC NULLS LAST, external_id DESC
