"""Streaming jobs that incrementally update stored results as files arrive.

Backfills can arrive years late and must still be included, so no watermark could safely evict keys from
a state store. State is kept in keyed tables instead. Each micro-batch reads and rewrites only the period
partitions it affects, and is aggregated before it is shuffled.
"""
