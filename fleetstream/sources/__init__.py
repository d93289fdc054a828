"""Readers of the stored tables and the raw text feeds, and writers of text payloads."""
