"""Hypothesis settings for property tests. Each example is a list of values run as one Spark job."""

from hypothesis import HealthCheck, Phase, settings

few_large_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
