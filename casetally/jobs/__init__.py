"""Batch jobs that keep stored tables up to date. Each can be retried after a failure."""
