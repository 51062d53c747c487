"""Derive metadata and plain-text records from WARC response records.

Each response produces a WAT-style ``metadata`` record, whose JSON holds the WARC and HTTP headers,
the digests, and the page's head and links. A response with text also produces a WET-style
``conversion`` record. Both reference the response in ``WARC-Refers-To``, and the metadata record
references the conversion record in ``WARC-Concurrent-To``.

Output is deterministic: record ids are hashes and dates are copied from the response, so reruns and
task retries write identical bytes. No shuffle is needed. See ``warc_files`` for archive I/O.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from estiva.functions.columns import column
from estiva.llm.arrays import split_batches
from estiva.llm.html_text import ParsedPage, parse_html
from estiva.llm.warc_format import (
    Message,
    decode_payload,
    verify_digest,
    format_record,
    labelled_digest,
    parse_record,
)

HTML_TYPES = ("text/html", "application/xhtml+xml")

_BATCH_BYTES = 2**22
_DERIVED_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "source_digest": pa.string(),
        "source_intact": pa.bool_(),
        "block_digest": pa.string(),
        "record": pa.binary(),
        "error": pa.string(),
    }
)


def build_derivatives(
    records: DataFrame, id_col: str = "origin", record_col: str = "record"
) -> DataFrame:
    """Return one row per derived record: ``origin``, main header fields and the full ``record``.

    ``source_digest`` is the response's declared payload digest, or a computed one if it is missing.
    ``source_intact`` indicates whether the declared digests match, and is null if there are none.

    Non-response records are skipped. A null, empty or malformed record produces one row with only
    an ``error``. An undecodable response produces its metadata with an ``error``, and one that is
    neither HTML nor plain text produces only metadata. An empty page produces an empty conversion.
    Duplicate rows produce identical records, and null ids are passed through. Other columns are
    ignored, and empty input produces empty output. Pages are never truncated.
    """
    input_df = records.select(
        column(id_col).alias("origin"),
        column(record_col).cast("binary").alias("record"),
    )
    return input_df.mapInArrow(
        _derive_batches,
        from_arrow_schema(_DERIVED_SCHEMA).add(input_df.schema["origin"]),
    ).select("origin", *_DERIVED_SCHEMA.names)


def _derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "record", _BATCH_BYTES):
        rows, source_idx = [], []
        for i, data in enumerate(batch["record"].to_pylist()):
            try:
                derived = _derive_records(data or b"")
            except ValueError as error:
                derived = [{"error": str(error)}]
            rows += derived
            source_idx += [i] * len(derived)
        origins = batch["origin"].take(pa.array(source_idx, pa.int64()))
        yield pa.RecordBatch.from_pylist(rows, _DERIVED_SCHEMA).append_column(
            "origin", origins
        )


def _derive_records(data: bytes) -> list[dict]:
    source = parse_record(data)
    if source.get("warc-type", "").lower() != "response":
        return []
    is_http = source.body.startswith(b"HTTP/")
    response = Message.parse(source.body) if is_http else Message("", [], source.body)
    declared_digest = source.get("warc-payload-digest")
    digest_checks = {
        verify_digest(source.get("warc-block-digest"), source.body),
        verify_digest(declared_digest, response.body),
    } - {None}
    shared = {
        "refers_to": source.get("warc-record-id"),
        "target_uri": source.get("warc-target-uri"),
        "source_digest": declared_digest or labelled_digest(response.body),
        "source_intact": all(digest_checks) if digest_checks else None,
    }
    try:
        page = _extract_page(response)
    except ValueError as error:
        page, shared["error"] = None, str(error)
    date = source.get("warc-date")
    source_id = shared["refers_to"] or labelled_digest(data)

    def build_row(
        record_type: str, content_type: str, content: str, concurrent_to: str | None
    ) -> dict:
        block = content.encode(errors="replace")
        record_id = (
            f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{record_type}').urn}>"
        )
        row = {"record_type": record_type, "record_id": record_id}
        row["block_digest"] = labelled_digest(block)
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": shared["target_uri"],
            "WARC-Refers-To": shared["refers_to"],
            "WARC-Concurrent-To": concurrent_to,
            "WARC-Block-Digest": row["block_digest"],
            "WARC-Source-Payload-Digest": shared["source_digest"],
            "Content-Type": content_type,
        }
        return shared | row | {"record": format_record(headers.items(), block)}

    conversions = (
        [build_row("conversion", "text/plain; charset=utf-8", page.text, None)]
        if page
        else []
    )
    envelope = json.dumps(
        _build_envelope(source, response, page, shared), ensure_ascii=False
    )
    conversion_id = conversions[0]["record_id"] if conversions else None
    return [
        build_row("metadata", "application/json", envelope, conversion_id),
        *conversions,
    ]


def _extract_page(response: Message) -> ParsedPage | None:
    media_type = response.get("content-type", "").partition(";")[0].strip().lower()
    if (
        media_type in HTML_TYPES
        or not media_type
        and response.body.lstrip().startswith(b"<")
    ):
        return parse_html(decode_payload(response))
    return ParsedPage(decode_payload(response)) if media_type == "text/plain" else None


def _build_envelope(
    source: Message, response: Message, page: ParsedPage | None, shared: dict
) -> dict:
    status_line = dict(
        zip(("Version", "Status", "Reason"), response.first_line.split(None, 2))
    )
    response_metadata = {
        "Response-Message": status_line,
        "Headers": response.headers(),
        "Entity-Length": len(response.body),
        "Entity-Digest": shared["source_digest"],
    }
    if page:
        head = {
            "Title": page.title,
            "Lang": page.language,
            "Base": page.base,
            "Metas": page.metas,
        }
        response_metadata["HTML-Metadata"] = {"Head": head, "Links": page.links}
    return {
        "Envelope": {
            "Format": source.first_line,
            "WARC-Header-Metadata": source.headers(),
            "Payload-Metadata": {"HTTP-Response-Metadata": response_metadata},
        }
    }
