-- The applications of both business lines that have a user, with their stages.
SELECT * FROM (
    SELECT 'kdt' AS business_line, a."user".onlineUserId AS external_id, updatedAt AS updated_at,
        funnel.title AS stage_id, funnel.title AS stage_name, true AS is_known
    FROM kdt_applicants AS a
    UNION ALL
    SELECT 'hh', a."user".onlineUserId, updatedAt, funnel, stage.name, stage._id IS NOT NULL
    FROM hh_applicants AS a LEFT JOIN hh_funnels AS stage ON stage._id = a.funnel
)
WHERE external_id IS NOT NULL
