"""Batch jobs that transform source tables into extracts, device features and feature matrices."""
