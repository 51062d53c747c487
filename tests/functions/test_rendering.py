"""Check that vectorized string formatting matches Python's ``str``."""

from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from estiva.functions.rendering import python_texts

NEAR_POWERS_OF_TEN = st.builds(
    lambda m, e: m * 10.0**e, st.integers(-999, 999), st.integers(-9, 22)
)


@pytest.mark.parametrize(
    "values, arrow_type",
    [
        (st.floats() | NEAR_POWERS_OF_TEN, pa.float64()),
        (st.floats(width=32), pa.float32()),
        (st.booleans(), pa.bool_()),
        (st.dates(), pa.date32()),
        (st.datetimes(), pa.timestamp("us", "America/Sao_Paulo")),
    ],
)
@settings(max_examples=300, deadline=None)
@given(st.data())
def test_value_formatting_matches_python_str(values, arrow_type, data):
    samples = data.draw(st.lists(st.none() | values, max_size=30))
    expected = [None if value is None else str(value) for value in samples]
    assert python_texts(pa.array(samples, arrow_type)).to_pylist() == expected


@pytest.mark.parametrize("scale", [0, 2, 6, 7, 18])
@given(st.lists(st.integers(-(10**20), 10**20)))
def test_decimal_formatting_matches_python_str(scale, unscaled):
    values = pa.array([f"{n}e-{scale}" for n in unscaled], pa.string()).cast(
        pa.decimal128(38, scale)
    )
    assert python_texts(values).to_pylist() == list(map(str, values.to_pylist()))
