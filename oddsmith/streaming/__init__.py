"""Structured Streaming jobs. On restart, each resumes from the checkpoint in its output folder."""
