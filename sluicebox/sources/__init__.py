"""Data sources and sinks: the raw zone, REST endpoints, topics and tables."""
