"""A table with one row per taxpayer ID (CPF), updated incrementally from upload files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    lpad,
    max_by,
    pmod,
    regexp_substr,
    shiftright,
    struct,
    translate,
)

from estiva.functions.dates import parse_date
from estiva.plans.uploads.fields import without_null_tokens
from estiva.sinks.store import Store

CPF_DIGITS = 11

_LATEST_ROW_COLUMNS = ["row_id", "coluna_1", "coluna_2", "coluna_3"]


def normalize_cpf(raw_cpf: Column) -> Column:
    """Strip punctuation from a CPF and restore its leading zeros. Return null if malformed."""
    digits = regexp_substr(
        translate(raw_cpf, ".- ", ""), lit(rf"\A[0-9]{{1,{CPF_DIGITS}}}\z")
    )
    return lpad(digits, CPF_DIGITS, "0")


def upsert_taxpayers(rows: DataFrame, base_dir: str) -> DataFrame:
    """Upsert an increment of upload rows into ``taxpayers`` and return the updated table.

    The row with the highest ``row_id`` is kept per CPF, so the result does not depend on the order
    of increments or how files are split across them. Processed IDs are committed with the table as
    64-bit bitmaps, and rows that were already processed are skipped.
    """
    store = Store(rows.sparkSession, f"{base_dir}/table")
    seen_bitmaps = store.read("seen", "id_range bigint, id_bits bigint")
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("row_id", 64).cast("int")
    )
    bucketed_rows = rows.withColumn("id_range", shiftright("row_id", 6))
    new_rows = (
        bucketed_rows.dropDuplicates(["row_id"])
        .join(seen_bitmaps, "id_range", "left")
        .where(coalesce("id_bits", lit(0)).bitwiseAND(bitmask) == 0)
        .select(rows.columns)
        .transform(without_null_tokens)
    )
    cpf = normalize_cpf(col("cpf"))
    incoming = new_rows.where(cpf.isNotNull()).select(
        cpf.alias("cpf"),
        "row_id",
        parse_date(col("coluna_1")).alias("coluna_1"),
        "coluna_2",
        "coluna_3",
        lit(1).cast("bigint").alias("n_records"),
    )
    taxpayers = (
        incoming.unionByName(store.read("taxpayers", incoming.schema))
        .groupBy("cpf")
        .agg(
            max_by(struct(*_LATEST_ROW_COLUMNS), "row_id").alias("winner"),
            F.sum("n_records").alias("n"),
        )
        .select("cpf", "winner.*", col("n").alias("n_records"))
    )
    # Write the quarantine first: a crash between the commits may duplicate rows but can't lose them.
    Store(rows.sparkSession, f"{base_dir}/quarantine").append(
        rows=new_rows.where(cpf.isNull())
    )
    updated_bitmaps = (
        seen_bitmaps.union(bucketed_rows.select("id_range", bitmask))
        .groupBy("id_range")
        .agg(bit_or("id_bits").alias("id_bits"))
    )
    return store.replace(taxpayers=taxpayers, seen=updated_bitmaps).read("taxpayers")


def read_quarantined_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return the deduplicated rows with a missing or malformed CPF across all increments."""
    return Store(spark, f"{base_dir}/quarantine").read("rows").distinct()
