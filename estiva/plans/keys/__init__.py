"""Deterministic GUID surrogate keys for the DataFrame API and SQL."""
