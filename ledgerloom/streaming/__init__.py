"""Structured Streaming jobs that keep tables current as statements arrive."""
