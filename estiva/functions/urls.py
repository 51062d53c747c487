"""Build request URLs from key values, percent-encoded so they can't alter the URL structure."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, replace, url_encode

from estiva.functions.values import null_to_empty


def percent_encode(text: Column, space: str = "%20") -> Column:
    """Encode each UTF-8 byte as ``%XX``, except ASCII letters, digits and ``-._~``."""
    encoded = url_encode(text)
    # Spark uses HTML form encoding, which differs from URL path encoding for these three characters.
    for form_encoded, path_encoded in (("*", "%2A"), ("%7E", "~"), ("+", space)):
        encoded = replace(encoded, lit(form_encoded), lit(path_encoded))
    return encoded


def build_url(base_url: str, *segments: Column, space: str = "%20") -> Column:
    """Append percent-encoded path segments to ``base_url``, treating nulls as empty strings."""
    encoded = [percent_encode(null_to_empty(segment), space) for segment in segments]
    return concat_ws("/", lit(base_url.rstrip("/")), *encoded)
