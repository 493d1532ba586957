"""Structured Streaming jobs that load, index and match series as they arrive."""
