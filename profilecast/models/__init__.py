"""Models that enrich user profiles with predicted attributes."""
