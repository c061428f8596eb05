"""Structured Streaming jobs.

Each job stores its checkpoint and tables in one output folder and resumes from there. Replaying a
micro-batch after a restart is idempotent. If ``every`` is set, the job triggers at that interval
until stopped; otherwise it processes the available data and terminates. Merchants, the registry
and the stored models are snapshotted when the job starts.
"""
