"""Structured Streaming forms of the jobs, and helpers to run them to completion."""
