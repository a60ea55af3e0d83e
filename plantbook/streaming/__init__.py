"""Structured Streaming jobs that update tables incrementally.

Rows can arrive months late, so no job sets a watermark or drops late data. Micro-batch boundaries, arrival order
and restarts do not affect the final tables. Each job takes `every`, a trigger interval such as "1 minute"; without
it, the job processes the available data and stops. Static tables are read once at startup, and each micro-batch
reads only the data near its own keys; restart a job to pick up newer static tables.
"""
