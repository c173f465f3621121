"""Runnable queries and jobs over a folder of bank tables."""
