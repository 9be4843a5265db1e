"""Transformations that build DataFrames from change logs and settings."""
