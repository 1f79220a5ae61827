"""Structured Streaming versions of the quality, cleaning and sales jobs.

Exported data can arrive arbitrarily late, so the queries use no watermarks and never drop late rows. State
therefore grows with the number of keys; on a cluster, use the RocksDB state store.
"""
