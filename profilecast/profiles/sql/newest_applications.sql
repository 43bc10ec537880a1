-- Each user's newest application per business line, with its stage as JSON.
-- uses: applications
SELECT DISTINCT ON (business_line, external_id) *,
    CASE WHEN stage_name IS NOT NULL AND updated_at IS NOT NULL THEN json_object(
        'funnel_name', stage_name,
        'funnel_updated_at',
        strftime(timezone('UTC', timezone('Asia/Seoul', updated_at)), '%Y-%m-%dT%H:%M:%SZ')
    )::VARCHAR END AS funnel_stage
FROM applications
ORDER BY business_line, external_id, updated_at DESC NULLS LAST, stage_id DESC NULLS LAST
