"""Data sources and sinks: tables, topics, folders and databases."""
