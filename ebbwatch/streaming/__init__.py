"""Structured Streaming jobs that incrementally update stored tables.

Messages and their duplicates can arrive arbitrarily late and must still be counted exactly once, so
no watermark could safely evict entries from a state store. These jobs keep their state in Parquet
tables instead. Each micro-batch runs as a regular batch job, with partial aggregation, adaptive
query execution and skew handling. It shuffles and writes only the affected keys, and looks them up
in sorted tables.
"""
