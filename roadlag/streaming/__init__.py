"""Structured Streaming jobs for the position feed.

Feeds repeat reports across polls, sometimes modified and sometimes hours late. Reports are deduplicated in Spark's
state store with a processing-time watermark, which bounds state size without dropping late data. Only reports that
are new to the state store are checked against existing rows in their hourly partitions. Each micro-batch writes with
an idempotency key, so a batch replayed after a restart is never applied twice. Between batches, every live table has
one current row per key.
"""
