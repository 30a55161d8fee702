"""Structured Streaming jobs with checkpointed, idempotent micro-batch sinks."""
