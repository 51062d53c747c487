"""Fixtures for testing the corpus operators with the query plans they would use at scale."""

import pytest


@pytest.fixture
def cluster(spark, like_a_cluster):
    """Spark session with multiple partitions, hot-key salting and auto-broadcast disabled."""
    return spark
