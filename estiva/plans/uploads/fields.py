"""Upload field definitions: how each field is parsed and mapped to the target table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from estiva.functions.dates import parse_date, parse_timestamp
from estiva.functions.values import as_number, null_if_token

FIELD_NAMES = ["coluna_1", "coluna_2", "coluna_3", "cpf"]
TAXPAYER_HEADER = "CPF"
MAX_TEXT_LENGTH = 8000
TEXT_TYPE = f"VARCHAR({MAX_TEXT_LENGTH})"


def _identity(text: Column) -> Column:
    return text


def _null_to_nan_text(text: Column) -> Column:
    return coalesce(text, lit("nan"))


def date_or_text(text: Column) -> Column:
    """Format dates as ``yyyy-MM-dd``; pass unparseable text through for the target to reject."""
    return coalesce(parse_date(text).cast("string"), text)


@dataclass(frozen=True)
class LoadField:
    """A field's column name, source header and target DDL type (``None`` if it isn't loaded).

    ``read`` converts the value for the load report and ``send`` converts it for the target. They
    differ where an invalid value must reach the target instead of silently becoming null.
    """

    name: str
    header: str
    ddl_type: str | None = None
    read: Callable[[Column], Column] = _identity
    send: Callable[[Column], Column] = _identity


# All fields load as strings except the date, which is day-first and must be valid.
TEXT_LOAD = (
    LoadField("coluna_1", "COLUNA_1", "DATE", read=parse_date, send=date_or_text),
    LoadField("coluna_2", "COLUNA_2", TEXT_TYPE),
    LoadField("coluna_3", "COLUNA_3", TEXT_TYPE),
)

# Timestamps are month-first and null if invalid; amounts must be numeric; CPFs keep leading zeros.
TYPED_LOAD = (
    LoadField(
        "coluna_1", "COLUNA_1", "TIMESTAMP", read=parse_timestamp, send=parse_timestamp
    ),
    LoadField(
        "coluna_2",
        "COLUNA_2",
        TEXT_TYPE,
        read=_null_to_nan_text,
        send=_null_to_nan_text,
    ),
    LoadField("coluna_3", "COLUNA_3", "FLOAT", read=as_number),
    LoadField("cpf", TAXPAYER_HEADER),
)


def target_types(fields: Sequence[LoadField]) -> dict[str, str]:
    """Return the target table's schema as a mapping of column name to DDL type."""
    return {field.name: field.ddl_type for field in fields if field.ddl_type}


def without_null_tokens(rows: DataFrame) -> DataFrame:
    """Replace null tokens with nulls in upload rows that are already split into fields."""
    return rows.withColumns({name: null_if_token(col(name)) for name in FIELD_NAMES})
