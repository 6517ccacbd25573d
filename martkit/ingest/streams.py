"""Stream delivered files inside Spark tasks, so that no file has to fit in memory.

Each input row represents one file and holds either its `content` or its `path` as a URI.
"""

import csv
import io
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from martkit.session import register_module_by_value
from martkit.sources.files import Location

register_module_by_value(__name__)

FileOpener = Callable[[], BinaryIO]

BLOCK_BYTES = 2**20
BATCH_ROWS = 2_000

# CSV formats. The first two are invalid. An irregular file is valid, but Spark's CSV reader would
# misread it: it contains a NUL, a CR outside a CRLF, or an empty first line ending in CRLF.
EMPTY = "empty"
UNBALANCED = "unbalanced_quotes"
IRREGULAR = "irregular"
PLAIN = "plain"
INVALID_FORMATS = (EMPTY, UNBALANCED)


def to_uri(location: Location) -> str:
    return quote(location.qualified(), safe=":/@")


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def map_files(
    files: DataFrame, work: Callable[[FileOpener, dict], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `work` to each file and return its output rows alongside the file's metadata.

    `work` receives a file opener and the metadata: every column except `content` and `path`.
    """
    added_schema = StructType.fromDDL(schema)
    output_schema = StructType([*files.drop("content", "path").schema, *added_schema])
    return files.mapInArrow(
        partial(_map_batches, work, to_arrow_type(added_schema)), output_schema
    )


def _map_batches(
    work: Callable, added: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata = batch.drop_columns(["content", "path"])
        file_indices = []
        rows = []
        for index, file in enumerate(metadata.to_pylist()):
            for row in work(
                partial(_open, batch["content"][index], batch["path"][index]), file
            ):
                file_indices.append(index)
                rows.append(row)
                if len(rows) == BATCH_ROWS:
                    yield _append_columns(
                        metadata.take(file_indices), pa.array(rows, added)
                    )
                    file_indices, rows = [], []
        if rows:
            yield _append_columns(metadata.take(file_indices), pa.array(rows, added))


def _append_columns(batch: pa.RecordBatch, rows: pa.StructArray) -> pa.RecordBatch:
    return pa.record_batch(
        [*batch.columns, *rows.flatten()], [*batch.schema.names, *rows.type.names]
    )


def _open(content: pa.Scalar, path: pa.Scalar) -> BinaryIO:
    if not path.is_valid:
        return io.BytesIO(content.as_buffer())
    fs, file_path = resolve_uri(path.as_py())
    return io.BufferedReader(fs.open_input_stream(file_path), BLOCK_BYTES)


def blocks(open_file: FileOpener) -> Iterator[bytes]:
    with open_file() as stream:
        yield from iter(partial(stream.read, BLOCK_BYTES), b"")


def detect_csv_format(chunks: Iterable[bytes]) -> str:
    """Classify a file by counting its quotes, NULs and bare carriage returns."""
    first_byte = b""
    last_byte = b""
    quote_count = 0
    irregular_count = 0
    for chunk in chunks:
        quote_count += chunk.count(b'"')
        crlf_count = chunk.count(b"\r\n") + (last_byte + chunk[:1] == b"\r\n")
        irregular_count += chunk.count(b"\0") + chunk.count(b"\r") - crlf_count
        first_byte = first_byte or chunk[:1]
        last_byte = chunk[-1:]
    if not first_byte or quote_count % 2:
        return UNBALANCED if first_byte else EMPTY
    return IRREGULAR if irregular_count or first_byte == b"\r" else PLAIN


def records(open_file: FileOpener) -> Iterator[list[str]]:
    """Yield the fields of each record, starting with the header and skipping empty lines."""
    csv.field_size_limit(sys.maxsize)
    with io.TextIOWrapper(open_file(), "utf-8", "replace", newline="") as stream:
        yield from filter(None, csv.reader(stream))


def header_row(open_file: FileOpener, file: dict) -> list[tuple]:
    return [(next(records(open_file), None),)]


def record_rows(open_file: FileOpener, file: dict) -> Iterable[tuple]:
    return (
        [(None, None)]
        if detect_csv_format(blocks(open_file)) in INVALID_FORMATS
        else enumerate(records(open_file))
    )


def shape_row(open_file: FileOpener, file: dict) -> list[tuple]:
    """Return the CSV format, header column count, data row count and maximum fields per row."""
    csv_format = detect_csv_format(blocks(open_file))
    field_counts = map(len, () if csv_format in INVALID_FORMATS else records(open_file))
    column_count = next(field_counts, None)
    row_count = 0
    max_field_count = 0
    for field_count in field_counts:
        row_count = row_count + 1
        max_field_count = max(max_field_count, field_count)
    return [(csv_format, column_count, row_count, max_field_count)]
