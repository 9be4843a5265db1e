"""Structured Streaming jobs that incrementally update stored tables from the change feed.

Changes can arrive weeks late and must still be processed, so no job uses a watermark. Results are
independent of batch boundaries, arrival order, duplicate deliveries and restarts.
"""
