"""Structured Streaming jobs that incrementally update tables as files arrive in an extract's folder.

Each job takes the extracts folder and an ``output_dir`` for its tables and checkpoint. It processes all
available data and returns the resulting table. When rerun with the same ``output_dir``, it resumes from the
checkpoint with exactly-once semantics.

Records arrive days or weeks late and must not be dropped, so the jobs use no watermarks. State is kept in each
job's stored tables, and results do not depend on arrival order.
"""
