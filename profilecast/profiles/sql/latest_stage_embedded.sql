-- uses: newest_applications
SELECT external_id, funnel_stage AS kdt_funnel_stage
FROM newest_applications
WHERE business_line = 'kdt'
