"""Structured Streaming jobs with checkpointed progress and state, restartable at any point."""
