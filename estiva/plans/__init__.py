"""The jobs, one package per subject.

In each package, ``queries`` runs the jobs on the tables of a data folder and ``duckdb_sql`` states
the same results in plain SQL, which the tests compare them with.
"""
