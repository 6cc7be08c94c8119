"""Structured Streaming sources, sinks and job runners."""
