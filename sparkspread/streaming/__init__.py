"""Incremental jobs over newly landed files.

Corrections and duplicates can arrive months late, and a watermark would drop them. These jobs
therefore keep their state in partitioned warehouse tables instead of Spark's state store, and every
write is idempotent. Results do not depend on batching, arrival order or restarts.
"""
