-- uses: newest_applications
SELECT external_id, funnel_stage AS hh_funnel_stage
FROM newest_applications
WHERE business_line = 'hh'
