"""Structured Streaming jobs that incrementally update tables from the logs.

Log records can arrive arbitrarily late, so no stream uses a watermark: the final tables are the
same regardless of arrival order and micro-batch boundaries. Each stream is a class that manages its
tables under one directory. The ``stream_*`` functions run a stream over a full input table, or over
the new files in a ``landing_dir``, and return the result.
"""
