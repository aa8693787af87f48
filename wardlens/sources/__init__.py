"""Data sources and sinks: declared schemas, extracts, the change feed and stored tables."""
