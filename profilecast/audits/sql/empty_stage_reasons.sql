-- uses: applications, newest_applications
SELECT business_line, external_id,
    CASE WHEN updated_at IS NULL THEN 'no_time' WHEN stage_id IS NULL THEN 'no_stage'
        WHEN NOT is_known THEN 'unknown_stage' ELSE 'unnamed_stage' END AS reason,
    EXISTS (
        FROM applications AS other
        WHERE other.business_line = newest.business_line AND other.external_id = newest.external_id
            AND other.updated_at IS NOT NULL AND other.stage_name IS NOT NULL
    ) AS recoverable
FROM newest_applications AS newest
WHERE funnel_stage IS NULL
