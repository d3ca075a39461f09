"""Structured Streaming jobs over file sources.

Candles can arrive days late and duplicates even later, so no watermark could safely evict a key. Jobs that
must track every candle or request therefore keep that state in a partitioned table, and each batch reads
only the partitions it touches. Spark's state store holds only the counters per exchange and hour.
"""
