"""Structured Streaming jobs that incrementally update tables as visits, documents and answers arrive."""
