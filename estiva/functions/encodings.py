"""Decode bytes to text without substituting replacement characters for invalid input."""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import decode, translate, try_validate_utf8

UTF_8 = "utf-8"
LATIN_1 = "latin-1"

# Printable Windows-1252 characters in the byte range that Latin-1 uses for control codes.
_CP1252_EXTRA_CHARS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")


def decoded(content: Column, encoding: str = UTF_8) -> Column:
    """Decode bytes as UTF-8, Latin-1 or Windows-1252. Decoding invalid UTF-8 returns null."""
    codec_name = codecs.lookup(encoding).name
    if codec_name == "utf-8":
        return try_validate_utf8(content.cast("string"))
    if codec_name == "iso8859-1":
        return decode(content, "ISO-8859-1")
    if codec_name == "cp1252":
        control_chars = _CP1252_EXTRA_CHARS.encode(codec_name).decode(LATIN_1)
        return translate(decoded(content, LATIN_1), control_chars, _CP1252_EXTRA_CHARS)
    raise ValueError(
        f"files can be read as UTF-8, Latin-1 or Windows-1252, not as {encoding}"
    )
