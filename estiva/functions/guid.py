"""Deterministic GUIDs: the MD5 of single-byte-encoded text, in little-endian UUID layout.

The encoding and byte order must not change, because existing keys were generated this way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    encode,
    length,
    md5,
    octet_length,
    regexp_replace,
    translate,
    unhex,
    when,
)

# Windows-1252 characters in Latin-1's control range, and the corresponding control codes.
_CP1252_EXTRA_CHARS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
_CP1252_EXTRAS_AS_LATIN_1 = _CP1252_EXTRA_CHARS.encode("cp1252").decode("latin-1")

_OUTSIDE_LATIN_1 = r"[^\x00-\xff]"
_OUTSIDE_WINDOWS_1252 = rf"[^\x00-\x7f\xa0-\xff{_CP1252_EXTRA_CHARS}]"


def single_byte_md5(text: Column) -> Column:
    """Return the hex MD5 of ``text`` encoded as Latin-1, falling back to Windows-1252, then null.

    Spark has no Windows-1252 encoder, so that charset's extra characters are first mapped to the
    Latin-1 characters with the same byte values.
    """
    latin_1_text = when(~text.rlike(_OUTSIDE_LATIN_1), text).when(
        ~text.rlike(_OUTSIDE_WINDOWS_1252),
        translate(text, _CP1252_EXTRA_CHARS, _CP1252_EXTRAS_AS_LATIN_1),
    )
    is_ascii = octet_length(text) == length(text)
    return md5(
        when(is_ascii, text.cast("binary")).otherwise(
            encode(latin_1_text, "ISO-8859-1")
        )
    )


def format_guid(hex_digest: Column) -> Column:
    """Format 32 hex digits as an uppercase GUID, byte-swapping the first three groups."""
    upper_hex = F.hex(unhex(hex_digest))
    return regexp_replace(
        upper_hex, r"\A" + "(..)" * 8 + "(....)", "$4$3$2$1-$6$5-$8$7-$9-"
    )


def guid_of(text: Column) -> Column:
    """Return the GUID for ``text``, or null if neither Latin-1 nor Windows-1252 can encode it."""
    return format_guid(single_byte_md5(text))
