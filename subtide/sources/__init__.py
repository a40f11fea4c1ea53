"""Data sources and sinks: table definitions, Parquet folders, CSV files, the warehouse and scratch space."""
