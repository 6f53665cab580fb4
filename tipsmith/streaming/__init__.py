"""Streaming versions of the batch jobs, with exactly-once processing of incoming files."""
