"""Structured Streaming jobs with checkpointed, exactly-once progress."""
