"""Identity resolution: match accounts and upload rows that belong to the same person."""
