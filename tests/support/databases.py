"""Helpers for using SQLite files as target databases, so tests need no database server."""

from __future__ import annotations

import sqlite3
from collections.abc import Callable
from contextlib import closing
from pathlib import Path


def make_connection_factory(path: Path) -> Callable[[], sqlite3.Connection]:
    """Return a SQLite connection factory with a busy timeout to wait for concurrent writers."""
    return lambda: sqlite3.connect(path, timeout=60)


def execute(path: Path, statement: str) -> list[tuple]:
    """Execute and commit one SQL statement, returning its result rows."""
    with closing(make_connection_factory(path)()) as connection, connection:
        return connection.execute(statement).fetchall()
