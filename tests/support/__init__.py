"""Test utilities: synthetic data, pure Python reference implementations and comparison helpers."""
