"""Structured Streaming loads that write to the same table format as batch loads."""
