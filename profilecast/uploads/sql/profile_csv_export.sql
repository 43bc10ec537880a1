-- uses: user_profile
SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM user_profile
