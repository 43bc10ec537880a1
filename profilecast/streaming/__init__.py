"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark, since the equivalent batch tables include arbitrarily late data. State is
therefore retained indefinitely per user or per signup; use the RocksDB state store on a cluster.
Results are independent of micro-batch boundaries, input order and restarts.
"""
