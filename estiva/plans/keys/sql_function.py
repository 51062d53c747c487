"""Spark SQL UDF for generating surrogate keys.

A function defined in SQL has a fixed signature. This one takes any number of arguments of any type,
so it is an Arrow UDF. From Python, ``with_surrogate_key`` produces the same keys, and leaves the
JVM only to convert floating-point, binary and nested values to strings.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from estiva.functions.rendering import python_texts
from estiva.plans.keys.surrogate import NULL_TEXT

FUNCTION_NAME = "funcao_cria_pk"

# GUID layout: the order of the digest's bytes, and the hex offsets at which hyphens are inserted.
_BYTE_ORDER = [3, 2, 1, 0, 5, 4, 7, 6, *range(8, 16)]
_HYPHEN_POSITIONS = [8, 12, 16, 20]


def register_key_function(spark: SparkSession, name: str = FUNCTION_NAME) -> None:
    """Register ``name(value, ...)`` as a SQL function in this session."""
    spark.udf.register(name, arrow_udf(_compute_keys, "string"))


def _compute_keys(*columns: pa.Array) -> pa.Array:
    key_texts = pc.binary_join_element_wise(
        *map(python_texts, columns),
        "",
        null_handling="replace",
        null_replacement=NULL_TEXT,
    ).dictionary_encode()
    digests = [_compute_digest(text) for text in key_texts.dictionary.to_pylist()]
    return _format_guids(digests).take(key_texts.indices)


def _compute_digest(text: str) -> bytes | None:
    for charset in ("latin-1", "cp1252"):
        encoded = text.encode(charset, errors="ignore")
        if len(encoded) == len(text):
            return hashlib.md5(encoded, usedforsecurity=False).digest()
    return None


def _format_guids(digests: list[bytes | None]) -> pa.Array:
    digest_bytes = np.frombuffer(
        b"".join(digest or bytes(16) for digest in digests), np.uint8
    )
    hex_digits = (
        digest_bytes.reshape(-1, 16)[:, _BYTE_ORDER].tobytes().hex().upper().encode()
    )
    guid_chars = np.insert(
        np.frombuffer(hex_digits, np.uint8).reshape(-1, 32),
        _HYPHEN_POSITIONS,
        ord("-"),
        1,
    )
    null_mask = np.array([digest is None for digest in digests], bool)
    return pa.array(
        np.frombuffer(guid_chars.tobytes(), "S36"), pa.binary(), mask=null_mask
    ).cast("string")
