"""Structured Streaming versions of the session fact and daily reports."""
