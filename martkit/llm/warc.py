"""Write and read WARC 1.1 records (ISO 28500)."""

import hashlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martkit.llm.arc import END_OF_HTTP_HEADERS
from martkit.llm.archive_files import repartition_by_path, open_archive, read_up_to
from martkit.llm.batches import CHUNK_BYTES

HTTP_RESPONSE = "application/http; msgtype=response"
# Columns that `read_warc` populates directly from WARC header fields.
HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "url": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
ROW_OVERHEAD_BYTES = 512


def digest(content: bytes) -> str:
    return "sha256:" + hashlib.sha256(content).hexdigest()


def warc_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record, adding the block's digest and length. Null or empty fields are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    lines = [
        f"{name}: {value.replace('\r', '%0D')}"
        for name, value in fields.items()
        if value
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines, "", ""]).encode(), block, b"\r\n\r\n"]
    )


def read_warc(files_df: DataFrame, with_payload: bool = True) -> DataFrame:
    """Stream the WARC files at the URIs in the `path` column and return one row per record.

    Returns the main header fields plus `http_headers`, `payload_bytes`, `payload` (if
    `with_payload` is set) and `intact`: whether the record's declared SHA-256 digests match its
    content. Revisit records have no payload of their own. Malformed files raise an error.
    """
    schema = [f"{name} string" for name in ("path", *HEADER_COLUMNS, "http_headers")]
    schema += ["payload_bytes bigint", "intact boolean"] + [
        "payload binary"
    ] * with_payload
    return map_files(files_df, _warc_rows, ", ".join(schema))


def map_files(
    files_df: DataFrame, rows_of: Callable[[str], Iterator[dict]], schema: str
) -> DataFrame:
    """Flat-map `rows_of` over each distinct, non-null `path`, emitting size-bounded batches."""
    paths_df = repartition_by_path(files_df.select("path").dropna()).distinct()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return paths_df.mapInArrow(partial(_file_batches, rows_of, arrow_schema), schema)


def _file_batches(
    rows_of: Callable, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for row in rows_of(path):
            rows.append(row)
            buffered_bytes += ROW_OVERHEAD_BYTES + len(row.get("payload", b""))
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _warc_rows(path: str) -> Iterator[dict]:
    with open_archive(path) as stream:
        while line := stream.readline():
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"{path}: expected a WARC record, found {line[:40]!r}")
            fields = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, _, value = line.decode(errors="replace").partition(":")
                fields[name.lower()] = value.strip()
            block = read_up_to(stream, int(fields["content-length"]))
            yield {"path": path, **_parse_record(fields, block)}


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    payload_offset = END_OF_HTTP_HEADERS.search(block).end() if is_http else 0
    payload = block[payload_offset:]

    def verify_digest(field: str, content: bytes) -> bool:
        return not fields.get(field, "").startswith("sha256:") or fields[
            field
        ] == digest(content)

    is_block_intact = len(block) == int(fields["content-length"]) and verify_digest(
        "warc-block-digest", block
    )
    is_revisit = fields.get("warc-type") == "revisit"
    return {
        **{column: fields.get(field) for column, field in HEADER_COLUMNS.items()},
        "http_headers": block[:payload_offset].decode("latin-1"),
        "payload_bytes": len(payload),
        "intact": is_block_intact
        and (is_revisit or verify_digest("warc-payload-digest", payload)),
        "payload": payload,
    }
