"""Structured Streaming forms of the jobs, each restartable from its checkpoint."""
