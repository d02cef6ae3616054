"""Data sources and sinks: feeds, landing files, extracts and lakehouse tables."""
