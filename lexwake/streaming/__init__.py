"""Structured Streaming jobs that incrementally update stored tables.

Each ``maintain_*`` function takes a stream and a root directory and returns the running query.
Without an ``interval``, the query processes the available data and stops; with one, such as
``"1 minute"``, it runs on that trigger interval. Restarting on the same root resumes from the
checkpoint.

Reports may arrive arbitrarily late, so the jobs use no watermarks and never skip old files.
Previously seen records are looked up in Spark's keyed state, and mutable tables are stored as
changelogs, so write volume scales with the batch size rather than the full history.
"""
