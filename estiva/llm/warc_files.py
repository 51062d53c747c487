"""Streaming WARC reader and writer. Tasks hold a few records in memory, never a whole file.

Streaming requires a file system that PyArrow can open. Other file systems fall back to Spark's
built-in reader and writer, with the same records but the limitations noted on each function.
"""

from __future__ import annotations

import gzip
import io
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, length, substring

from estiva import filesystem
from estiva.llm.warc_format import RECORD_END, split_records

_BATCH_BYTES = 2**22
_BUFFER_BYTES = 2**20
_GZIP_MAGIC = b"\x1f\x8b"
_RECORD_SCHEMA = pa.schema({"origin": pa.string(), "record": pa.binary()})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at a path or glob into ``(origin, record)`` rows.

    ``origin`` is the file path, ``#`` and the zero-based record index. Each file is streamed by one
    task and can be any size, but the Spark fallback requires files under 2 GB. A corrupt file
    yields its records up to the point of corruption, followed by one null record.
    """
    source = (
        "_metadata.file_path" if filesystem.opens_in_python(spark, path) else "content"
    )
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", col(source).alias("source"))
    )
    return files.mapInArrow(_split_files, "origin string, record binary")


def write_archives(derivatives: DataFrame, output_dir: str) -> None:
    """Write gzipped WARC files to a new directory, partitioned by record type.

    Each record is a separate gzip member, as the standard recommends, so readers can seek to any
    record. The Spark fallback compresses per file instead. Files get their final names only once
    complete, task retries reuse those names, and a ``_SUCCESS`` marker is written last. Null
    records are skipped.
    """
    spark = derivatives.sparkSession
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(
            f"archives are written to a new folder, but {output_dir} exists"
        )
    records = derivatives.where(isnotnull("record")).select("record_type", "record")
    if filesystem.opens_in_python(spark, output_dir):
        write = partial(
            _write_partition, filesystem.to_qualified_uri(spark, output_dir)
        )
        records.mapInArrow(write, "path string").write.format("noop").mode(
            "append"
        ).save()
        filesystem.create_empty_file(spark, f"{output_dir}/_SUCCESS")
    else:
        # Derived records are UTF-8, so the text writer can add the terminator as a line separator.
        stripped = substring("record", 1, length("record") - len(RECORD_END)).cast(
            "string"
        )
        writer = records.select("record_type", stripped).write.partitionBy(
            "record_type"
        )
        writer.text(output_dir, compression="gzip", lineSep=RECORD_END.decode())


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, source in zip(batch["path"].to_pylist(), batch["source"]):
            rows, n_bytes = [], 0
            for i, record in enumerate(_read_records(source)):
                rows.append({"origin": f"{path}#{i}", "record": record})
                if (n_bytes := n_bytes + len(record or b"")) > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_records(source: pa.Scalar) -> Iterator[bytes | None]:
    """Yield a file's records, ending with ``None`` if the file is corrupt.

    I/O errors are not treated as corruption. They fail the task so that Spark retries it.
    """
    with io.BufferedReader(_open_stream(source), _BUFFER_BYTES) as stream:
        is_gzipped = stream.peek(2).startswith(_GZIP_MAGIC)
        try:
            yield from split_records(
                gzip.GzipFile(fileobj=stream) if is_gzipped else stream
            )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error):
            yield None


def _open_stream(uri_or_content: pa.Scalar) -> pa.NativeFile:
    if not isinstance(uri_or_content, pa.StringScalar):
        return pa.BufferReader(uri_or_content.as_buffer())
    fs, path = FileSystem.from_uri(uri_or_content.as_py())
    return fs.open_input_stream(path, compression=None)


def _write_partition(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, output_dir = FileSystem.from_uri(uri)
    tmp_name = f"_{uuid.uuid4().hex}"
    name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    files: dict[str, pa.NativeFile] = {}
    with ExitStack() as stack:
        for batch in batches:
            for record_type, record in zip(
                batch["record_type"].to_pylist(), batch["record"]
            ):
                if (subdir := f"{output_dir}/record_type={record_type}") not in files:
                    fs.create_dir(subdir)
                    stream = fs.open_output_stream(
                        f"{subdir}/{tmp_name}", None, _BUFFER_BYTES
                    )
                    files[subdir] = stack.enter_context(stream)
                files[subdir].write(
                    gzip.compress(record.as_py(), compresslevel=6, mtime=0)
                )
    for subdir in files:
        fs.move(f"{subdir}/{tmp_name}", f"{subdir}/{name}")
        yield pa.record_batch({"path": [f"{subdir}/{name}"]})
