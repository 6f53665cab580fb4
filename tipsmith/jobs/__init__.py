"""Batch jobs that move trips between data lake zones. Each can be safely stopped and restarted."""
