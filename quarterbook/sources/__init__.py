"""Readers for archives, CSV members and per-quarter files, plus the store that jobs write to."""
