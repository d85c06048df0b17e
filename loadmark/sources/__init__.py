"""Data sources and sinks: files, databases, services and tables."""
