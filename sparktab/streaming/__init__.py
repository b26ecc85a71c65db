"""Structured Streaming jobs with checkpointed state and merged target tables."""
