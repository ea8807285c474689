"""Data sources and sinks: input tables, delivered files and stored tables."""
