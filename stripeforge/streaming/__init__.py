"""Restartable feeds over landed tables, built on Structured Streaming."""
