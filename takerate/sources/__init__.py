"""Data sources and sinks: source tables, delimited files, the warehouse and databases."""
