"""Structured Streaming jobs that incrementally update tables as capture files arrive."""
