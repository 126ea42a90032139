"""Structured Streaming jobs.

Each ``start_`` function returns the running queries. Offsets and state are checkpointed alongside the output tables,
so restarting a job on the same store resumes it. The final table contents are independent of batch boundaries,
arrival order and restarts, provided no row exceeds the caller's allowed lateness. Rows that exceed it are written
to a quarantine table.
"""
