"""Structured Streaming forms of the engine's jobs."""
