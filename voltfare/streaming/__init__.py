"""Structured Streaming jobs.

Each module has ``start_*`` functions, which attach a job to a live stream, and entry points taking
``(spark, data_dir)``, which replay a stored table through that job in arrival order.

Uploads can arrive weeks late and must still be counted, so jobs do not use a watermark to drop late
data. Long-lived state is kept in partitioned tables, as a state store could never evict it.
"""
