"""Structured Streaming sources, exactly-once batch sinks and stream jobs."""
