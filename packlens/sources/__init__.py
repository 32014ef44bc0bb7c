"""Data sources and sinks: feed layouts, landing zones, text files and stored tables."""
