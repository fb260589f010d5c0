"""Structured Streaming jobs over arriving observation files (see ``jobs``)."""
