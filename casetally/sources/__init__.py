"""Data sources and storage: input tables, persisted tables and scratch space."""
