from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from hypothesis import given
from hypothesis import strategies as st

from estiva.functions.guid import guid_of
from estiva.plans.keys import surrogate
from estiva.plans.keys.sql_function import register_key_function
from estiva.session import create_local_dataframe
from estiva.sinks.store import Store
from tests.support import by_hand
from tests.support.compare import evaluate, collect_rows
from tests.support.properties import few_large_examples

KNOWN_KEYS = {
    "": "D98C1DD4-008F-04B2-E980-0998ECF8427E",
    "abc": "98500190-D23C-B04F-D696-3F7D28E17F72",
    "São Paulo": "5251C27F-D993-959E-B174-5E81D6ABBDF4",
    "€10": "1008ED23-DDF1-4FFF-1C14-6D2354E770CB",
    "漢": None,
    "€\x85": None,
}

VALUE_STRATEGIES = {
    "string": st.text(
        st.characters(max_codepoint=255) | st.sampled_from("€’Ÿ"), max_size=4
    ),
    "bigint": st.integers(-(2**63), 2**63 - 1),
    "boolean": st.booleans(),
    "double": st.floats(),
    "float": st.floats(width=32),
    "decimal(12,2)": st.integers(-(10**11), 10**11).map(
        lambda n: Decimal(n).scaleb(-2)
    ),
    "decimal(20,10)": st.integers(-(10**11), 10**11).map(
        lambda n: Decimal(n).scaleb(-10)
    ),
    "date": st.dates(),
    "timestamp": st.datetimes(timezones=st.just(timezone.utc)),
    "array<int>": st.lists(st.none() | st.integers(0, 9), max_size=2),
}


def test_guids_match_previously_issued_keys(spark):
    assert evaluate(spark, guid_of, KNOWN_KEYS) == list(KNOWN_KEYS.values())


def test_guids_match_reference_for_characters_with_and_without_euro_sign(spark):
    texts = [
        chr(codepoint) + suffix for codepoint in range(0x2200) for suffix in ("", "€")
    ]
    assert evaluate(spark, guid_of, texts) == list(map(by_hand.key, texts))


@few_large_examples
@given(
    st.lists(
        st.tuples(*[st.none() | strategy for strategy in VALUE_STRATEGIES.values()]),
        min_size=60,
    )
)
def test_dataframe_sql_and_python_keys_match_for_all_types(spark, rows):
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    df = create_local_dataframe(
        spark,
        rows,
        ", ".join(f"c{n} {dtype}" for n, dtype in enumerate(VALUE_STRATEGIES)),
    )
    expected = [(by_hand.key(*map(strip_timezone, row)),) for row in rows]
    assert (
        collect_rows(surrogate.with_surrogate_key(df, df.columns).select("sk"))
        == expected
    )
    register_key_function(spark)
    statement = f"SELECT funcao_cria_pk({', '.join(df.columns)}) FROM {{rows}}"
    assert collect_rows(spark.sql(statement, rows=df)) == expected


def test_sql_function_accepts_literals_and_null(spark):
    register_key_function(spark)
    assert spark.sql("SELECT funcao_cria_pk(1, NULL)").first()[0] == by_hand.key(
        "1None"
    )


def test_separator_prevents_key_collisions(spark):
    df = create_local_dataframe(spark, [(1, 23), (12, 3)], "a int, b int")
    for separator, n_keys in (("", 1), ("|", 2)):
        keyed_df = surrogate.with_surrogate_key(df, ["a", "b"], separator=separator)
        assert keyed_df.select("sk").distinct().count() == n_keys


def test_summary_counts_rows_with_null_key(spark, tmp_path):
    df = create_local_dataframe(spark, [("a",), ("漢",), (None,)], "name string")
    assert surrogate.publish_keyed_table(df, ["name"], str(tmp_path)).columns == [
        "name",
        "sk",
    ]
    assert collect_rows(Store(spark, str(tmp_path)).read("summary")) == [(3, 1)]
