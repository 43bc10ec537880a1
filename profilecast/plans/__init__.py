"""End-to-end jobs, composed of the profile, upload and delivery steps."""
