"""Structured Streaming forms of the operators and the long-running jobs."""
