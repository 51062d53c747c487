"""Validate sketches against exact counts, and models against holdout data and simple baselines."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from estiva.plans.migration import queries as migration
from estiva.plans.migration.import_rules import TYPE_MAP
from estiva.plans.sales import queries as sales
from estiva.plans.uploads import queries as uploads
from estiva.plans.web import queries as web
from tests.support import by_hand
from tests.support.by_hand import group_by
from tests.support.compare import collect_rows, read_table_rows


def test_approx_column_profile(spark, data_dir):
    rows = read_table_rows(data_dir, "load_rows")
    rows_by_file = {**group_by(rows, lambda row: row.file_name), None: rows}
    profile = collect_rows(uploads.approx_column_profile(spark, data_dir))
    assert len({row[:2] for row in profile}) == len(profile) == 4 * len(rows_by_file)
    for file, column, n_values, n_nulls, max_length, estimate in profile:
        values = [
            value
            for row in rows_by_file[file]
            if (value := by_hand.clean(getattr(row, column)))
        ]
        assert (n_values, n_nulls) == (
            len(values),
            len(rows_by_file[file]) - len(values),
        )
        assert max_length == max(map(len, values), default=None)
        assert estimate == (
            pytest.approx(len(set(values)), rel=0.05, abs=3) if values else 0
        )


def test_approx_revenue_quantiles(spark, data_dir):
    lines = [
        line
        for line in read_table_rows(data_dir, "sales_history")
        if None not in (line.loja, line.quantidade_vendida, line.preco_unitario)
    ]
    lines_by_store = group_by(lines, lambda line: line.loja)
    result = collect_rows(sales.approx_revenue_quantiles(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(lines_by_store)
    for store, n_lines, *estimates in result:
        revenues = sorted(
            line.quantidade_vendida * line.preco_unitario
            for line in lines_by_store[store]
        )
        assert n_lines == len(revenues)
        tolerance = 0.001 * n_lines + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(revenues, estimate) + 1
            max_rank = bisect_right(revenues, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * n_lines <= max_rank + tolerance


def test_approx_frequent_songs(spark, data_dir):
    searches = read_table_rows(data_dir, "song_requests")
    counts = Counter((s.banda, s.musica) for s in searches if s.banda and s.musica)
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(web.approx_frequent_songs(spark, data_dir))
    }
    assert {
        song for song, n in counts.items() if n >= 0.005 * counts.total()
    } <= estimates.keys()
    for song, estimate in estimates.items():
        assert counts[song] >= 0.004 * counts.total()
        assert abs(estimate - counts[song]) <= 0.001 * counts.total()


def test_store_demand_forecast(spark, data_dir):
    demand = Counter()
    for line in read_table_rows(data_dir, "sales_history"):
        if (
            line.loja is not None
            and line.sold_at
            and (line.quantidade_vendida or 0) > 0
        ):
            demand[line.loja, line.sold_at.date()] += line.quantidade_vendida
    dates = [date(2024, 1, 1) + timedelta(days) for days in range(366)]
    training_dates = dates[:-28]
    holdout_dates = dates[-28:]
    keys = sorted(
        {
            (s, day)
            for s, sale_date in demand
            if sale_date in training_dates
            for day in holdout_dates
        }
    )
    forecasts = sorted(collect_rows(sales.store_demand_forecast(spark, data_dir)))
    assert [row[:2] for row in forecasts] == keys
    assert all(0 <= row[2] < math.inf for row in forecasts)
    weekday_means = [
        np.mean(
            [
                demand[store, past_day]
                for past_day in training_dates
                if past_day.weekday() == day.weekday()
            ]
        )
        for store, day in keys
    ]
    actual = [demand[key] for key in keys]
    error = math.dist([row[2] for row in forecasts], actual)
    assert error <= 1.05 * math.dist(weekday_means, actual)


def test_store_segments(spark, data_dir):
    lines = [
        s
        for s in read_table_rows(data_dir, "sales_history")
        if None not in (s.loja, s.produto)
    ]
    counts = {
        store: Counter(line.produto.lower().split(" ")[0] for line in group)
        for store, group in group_by(lines, lambda line: line.loja).items()
        if len(group) >= 100
    }
    categories = sorted(set().union(*counts.values()))
    features = {
        s: tuple(c[name] / c.total() for name in categories) for s, c in counts.items()
    }
    result = collect_rows(sales.store_segments(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (s, c.total()) for s, c in counts.items()
    )
    centroids = {
        segment: np.mean([features[row[0]] for row in members], axis=0)
        for segment, members in group_by(result, lambda row: row[2]).items()
    }
    assert sorted(centroids) == list(range(min(4, len(set(features.values())))))
    for store, _, segment, distance in result:
        assert distance == pytest.approx(
            math.dist(features[store], centroids[segment]), abs=1e-9
        )
        assert all(
            math.dist(features[store], centroid) > distance - 1e-6
            for centroid in centroids.values()
        )


def test_column_type_suggest(spark, data_dir):
    def get_prefix(row) -> str:
        return row.column_name.upper().split("_")[0]

    def get_most_common_label(examples: list) -> str | None:
        label_counts = Counter(TYPE_MAP[row.column_type] for row in examples)
        return min(
            label_counts, key=lambda label: (-label_counts[label], label), default=None
        )

    rows = [
        row
        for row in read_table_rows(data_dir, "source_columns")
        if row.column_name is not None
    ]
    labelled = [row for row in rows if row.column_type in TYPE_MAP]
    training = [row for row in labelled if row.row_id % 5]
    holdout = [row for row in labelled if not row.row_id % 5]
    unlabelled = [row for row in rows if row.column_type not in TYPE_MAP]
    result = collect_rows(migration.column_type_suggest(spark, data_dir))
    expected = [(row.row_id, True) for row in holdout] + [
        (row.row_id, False) for row in unlabelled
    ]
    assert sorted(row[:2] for row in result) == sorted(expected)

    predictions = {row_id: label for row_id, _, label in result}
    assert set(predictions.values()) <= set(TYPE_MAP.values())
    for same_name_rows in group_by(
        holdout + unlabelled, lambda row: row.column_name.upper()
    ).values():
        assert len({predictions[row.row_id] for row in same_name_rows}) == 1
    label_by_prefix = {
        prefix: get_most_common_label(examples)
        for prefix, examples in group_by(training, get_prefix).items()
    }
    default_label = get_most_common_label(training)
    n_baseline_correct = sum(
        label_by_prefix.get(get_prefix(row), default_label) == TYPE_MAP[row.column_type]
        for row in holdout
    )
    n_model_correct = sum(
        predictions[row.row_id] == TYPE_MAP[row.column_type] for row in holdout
    )
    assert n_model_correct >= n_baseline_correct - 0.05 * len(holdout)


def test_timestamp_format_guess(spark, data_dir):
    parsers = {
        "yyyy-M-d": lambda text: by_hand.parse_timestamp(text, "%Y-%m-%d"),
        "d/M/yyyy": lambda text: "/" in text
        and by_hand.parse_timestamp(text, "%d/%m/%Y"),
        "M/d/yyyy": lambda text: "/" in text
        and by_hand.parse_timestamp(text, "%m/%d/%Y"),
    }
    result = collect_rows(uploads.timestamp_format_guess(spark, data_dir))
    input_rows = [
        (row.row_id, row.file_name, row.coluna_1)
        for row in read_table_rows(data_dir, "load_rows")
    ]
    assert sorted(row[:3] for row in result) == sorted(input_rows)
    for rows in group_by(result, lambda row: row[1]).values():
        (timestamp_format,) = {row[3] for row in rows}
        n_baseline_parsed = max(
            sum(bool(parse(row[2] or "")) for row in rows) for parse in parsers.values()
        )
        assert sum(row[4] is not None for row in rows) >= n_baseline_parsed
        for _, _, text, _, parsed_at in rows:
            if timestamp_format in parsers and (
                expected := parsers[timestamp_format](text or "")
            ):
                assert parsed_at == expected


def test_stamp_layouts(spark, data_dir):
    """Parsed timestamps match pandas wherever it supports the file's format and time zone."""
    result = collect_rows(uploads.stamp_layouts(spark, data_dir))
    assert len(result) == len(read_table_rows(data_dir, "stamp_rows"))
    n_matched = 0
    for _, _, text, timestamp_format, parsed_at in result:
        if parsed_at and "yyyy" in timestamp_format and parsed_at.year > 1900:
            options = {
                "format": "mixed",
                "dayfirst": timestamp_format.startswith("d"),
                "errors": "coerce",
            }
            expected = pd.to_datetime(text.replace("MZ", "M UTC"), utc=True, **options)
            if expected is not pd.NaT:
                assert parsed_at == expected.floor("us"), text
                n_matched += 1
    assert n_matched >= 0.15 * len(result)
