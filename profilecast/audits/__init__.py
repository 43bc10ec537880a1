"""Data quality audits for source tables, profile rule gaps and pending uploads."""
