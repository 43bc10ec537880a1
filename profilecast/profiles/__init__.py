"""User profiles built from signups, applications, enrolments and card records."""
