"""Migrate tables between the lake and a relational database.

*Import* builds typed lake tables from a source system's column metadata. *Export* generates casts
and DDL for the target database from a lake catalog. The rules are expressions over metadata
tables, so one job covers any number of tables, and the same expressions determine the
transformations applied to the data.
"""
