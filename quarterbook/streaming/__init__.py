"""Structured Streaming jobs that incrementally update stored tables as filings, section rows and archives arrive."""
