"""Pre-load data quality checks for uploads. Rows are partially aggregated before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from estiva.functions.columns import total
from estiva.functions.dates import SlashDateOrder, parse_date
from estiva.functions.values import is_number, null_if_token
from estiva.operators.frames import union_all
from estiva.plans.uploads.fields import (
    FIELD_NAMES,
    MAX_TEXT_LENGTH,
    without_null_tokens,
)

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
SKETCH_PRECISION = 14


def parse_upload_dates(rows: DataFrame) -> DataFrame:
    """Parse each row's day-first or year-first date, keeping the raw text where parsing fails."""
    unparsed = when(isnull("parsed_date"), null_if_token(col("coluna_1")))
    return rows.withColumn("parsed_date", parse_date(col("coluna_1"))).select(
        "row_id", "parsed_date", unparsed.alias("unparsed_text")
    )


def summarize_file_quality(rows: DataFrame) -> DataFrame:
    """Count each file's duplicates and rows with nulls, invalid dates or amounts, or oversized text."""

    def count_rows_where(condition: Column) -> Column:
        return total(when(condition, col("count")))

    date = col("coluna_1")
    amount = col("coluna_3")
    max_length = greatest(length("coluna_2"), length(amount))
    return (
        without_null_tokens(rows)
        .groupBy("file_name", *FIELD_NAMES)
        .count()
        .groupBy("file_name")
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(greatest(*map(isnull, FIELD_NAMES))).alias("n_incomplete"),
            count_rows_where(date.isNotNull() & parse_date(date).isNull()).alias(
                "n_bad_dates"
            ),
            count_rows_where(~is_number(amount)).alias("n_bad_amounts"),
            count_rows_where(max_length > MAX_TEXT_LENGTH).alias("n_too_long"),
            F.sum(col("count") - 1).alias("n_repeats"),
        )
    )


def infer_slash_date_order(rows: DataFrame) -> DataFrame:
    """Infer whether each file's slash-separated dates are day-first or month-first.

    Only dates that are valid in exactly one order decide the result. Dates that parse differently
    in the two orders are counted as ambiguous, since the wrong order would silently corrupt them.
    """
    day_first = col("day_first")
    month_first = col("month_first")
    count_diff = col("n_day_only") - col("n_month_only")
    return (
        rows.select(
            "file_name",
            parse_date(col("coluna_1"), SlashDateOrder.DAY_FIRST).alias("day_first"),
            parse_date(col("coluna_1"), SlashDateOrder.MONTH_FIRST).alias(
                "month_first"
            ),
        )
        .groupBy("file_name")
        .agg(
            count_if(day_first.isNotNull() & month_first.isNull()).alias("n_day_only"),
            count_if(day_first.isNull() & month_first.isNotNull()).alias(
                "n_month_only"
            ),
            count_if(day_first != month_first).alias("n_ambiguous"),
        )
        .withColumn(
            "date_order",
            when(count_diff > 0, "day_first")
            .when(count_diff < 0, "month_first")
            .otherwise("unknown"),
        )
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return value and null counts, max length and approximate distinct count per file and column.

    Rows with a null ``file_name`` cover all files. They merge the files' HyperLogLog sketches,
    so the uploads are read only once.
    """

    def summarize_column(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            count_if(isnull(name)).alias("n_nulls"),
            F.max(length(name)).alias("max_length"),
            hll_sketch_agg(name, SKETCH_PRECISION).alias("sketch"),
        )

    cleaned = without_null_tokens(rows)
    summaries = array(*map(summarize_column, FIELD_NAMES)).alias("summaries")
    # Include an empty summary so the all-files rows are produced even when there are no uploads.
    empty_summary = cleaned.limit(0).agg(summaries)
    per_file = union_all([cleaned.groupBy("file_name").agg(summaries), empty_summary])
    rollup_keys = array_distinct(array("file_name", lit(None)))
    return (
        per_file.withColumn("file_name", explode(rollup_keys))
        .select("file_name", inline("summaries"))
        .groupBy("file_name", "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            F.sum("n_nulls").alias("n_nulls"),
            F.max("max_length").alias("max_length"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
