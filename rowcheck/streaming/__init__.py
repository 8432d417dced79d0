"""Structured Streaming jobs: the same rules applied to rows as they arrive,
with checkpointed state so a stopped stream resumes without loss or repeats."""
