-- The members of an attribute record, in the order they are sent.
SELECT * FROM unnest([
    'email', 'external_id', 'first_name', 'phone', 'user_type', 'is_marketing', 'signup_date',
    'business', 'applied_business', 'in_progress_business', 'completed_business', 'is_test',
    'kdt_funnel_stage', 'hh_funnel_stage', 'has_card', 'dob'
]) WITH ORDINALITY AS names(attribute, place)
