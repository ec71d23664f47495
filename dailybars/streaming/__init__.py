"""Structured Streaming jobs that update tables incrementally as files arrive.

Vendor corrections can arrive arbitrarily late, so no watermark could safely evict state from a state store.
These jobs keep their state in partitioned Parquet tables instead and merge each micro-batch into only the
affected partitions. Every merge is idempotent and order-independent, which together with
checkpointing gives exactly-once results across restarts.
"""
