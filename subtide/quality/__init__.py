"""Data quality: validation of incoming records and audits of input and stored tables."""
