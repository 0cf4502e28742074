"""Data sources and sinks: folders, tables, the inbox and databases."""
