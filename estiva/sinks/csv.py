"""CSV output that is compatible with other tools and round-trips losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quotes are doubled and nothing is trimmed; Spark's defaults use backslashes and trim on write.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    # The reader always skips comment lines, so use a comment character that the writer quotes.
    "comment": "#",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files aren't splittable on read, so cap their size.
_MAX_RECORDS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write the rows as CSV to a new folder, with a header and with nulls as empty fields."""
    rows.write.options(**_DIALECT, maxRecordsPerFile=_MAX_RECORDS_PER_FILE).csv(folder)


def read_written_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv``."""
    # Empty fields always read as null. A nullValue that never occurs keeps "" an empty string.
    reader = spark.read.options(**_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex)
    return reader.schema(schema).csv(folder)
