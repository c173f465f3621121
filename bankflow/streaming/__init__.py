"""Structured Streaming forms of the bank rules and summaries."""
