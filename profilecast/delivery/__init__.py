"""HTTP delivery of attribute records: batching, rate limiting, retries and request logging."""
