"""Data sources and sinks: the feed, the landing directory and tables."""
