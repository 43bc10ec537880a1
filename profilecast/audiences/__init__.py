"""Marketing audience sizing and segmentation reports built from user profiles."""
