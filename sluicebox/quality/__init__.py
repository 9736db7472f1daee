"""Metadata-driven data quality rules, a quarantine for rejected rows, and rule authoring tools."""
