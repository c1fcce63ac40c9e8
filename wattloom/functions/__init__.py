"""Spark SQL expression builders and the mapping between feature names and column names."""
