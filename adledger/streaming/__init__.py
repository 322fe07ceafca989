"""Streaming jobs that incrementally update warehouse tables as files arrive.

Late data is accepted indefinitely, so a watermark could never evict state. Per-order, per-customer
and per-ad state is therefore stored in date-partitioned tables, and each micro-batch reads and
rewrites only the affected partitions. Spark may replay a micro-batch after a restart, so every
write is idempotent.
"""
