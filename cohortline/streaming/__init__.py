"""Structured Streaming jobs that incrementally update study tables as files arrive."""
