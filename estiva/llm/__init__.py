"""Operators that turn crawled documents into training data for language models.

Operators take a DataFrame with an integer id column and a text column, both with configurable
names, and return ``doc_id`` plus their output columns. Other input columns are ignored and cannot
cause name collisions. The ``drop_*`` and ``mix`` functions instead return input rows with all of
their columns.

Wherever a join key can be skewed, the other side is a materialized table with one row per key. It
is broadcast if it is small enough; otherwise the hot keys are salted.

The rest of the library doesn't depend on this package.
"""
