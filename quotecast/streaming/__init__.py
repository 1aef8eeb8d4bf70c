"""Streaming jobs that incrementally update prices and statistics as files arrive."""
