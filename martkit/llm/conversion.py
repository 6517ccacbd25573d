"""Convert legacy ARC archives to WARC, deduplicating payloads.

The files are streamed twice. The first pass indexes their records, and Spark finds the first
capture of every payload in the whole collection. The second writes a WARC file for each ARC file.
Only digests and identifiers are shuffled, never payloads.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.arc import ArcRecord, read_arc
from martkit.llm.archive_files import (
    create_archive,
    repartition_by_path,
    folder_uri,
    open_archive,
)
from martkit.llm.warc import HTTP_RESPONSE, digest, map_files, warc_record
from martkit.operators.joins import join
from martkit.sources.scratch import materialize, workspace

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WARC_INFO = (
    b"software: martkit\r\nformat: WARC File Format 1.1\r\ndescription: from ARC\r\n"
)
# Maps ARC header fields to WARC header names. The last three exist only in ARC version 2.
ARC_TO_WARC_FIELDS = {
    "ip": "WARC-IP-Address",
    "status": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}
INDEX_SCHEMA = (
    "path string, offset bigint, problem string, record_id string, record_type string, "
    "url string, date string, http_headers string, payload_bytes bigint, payload_digest string"
)


def index_arcs(files: DataFrame) -> DataFrame:
    """Return one row per record or unparseable byte range in the ARC files listed in `path`."""
    return map_files(files, _index_rows, INDEX_SCHEMA)


def convert_arcs(
    files: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write a gzipped WARC file into `output_dir` for each ARC file whose URI is in `path`.

    Each file starts with a `warcinfo` record. HTTP captures become `response` records, other
    captures become `resource` records and version blocks become `metadata` records. Responses with
    identical payloads of at least `min_revisit_bytes` are deduplicated: the first is kept and the
    rest become `revisit` records that refer to it. They are ordered by `precedence`, an expression
    over `index_arcs` with nulls last, then by date, file and offset. Record IDs are derived from
    the source, so the conversion is idempotent.

    Returns one row per file: `arc_path`, the output `path`, and counts of `records`, `revisits`
    and `problems`. Truncated records are kept and flagged. Payloads may be empty or of any size
    that fits in memory. Null paths and empty files are skipped, duplicate paths are converted
    once, other columns are ignored, and empty input gives an empty result.
    """
    spark = files.sparkSession
    rank = F.lit(0) if precedence is None else precedence
    sort_key = F.struct(rank.isNull(), rank, "date", "path", "offset")
    with workspace(spark) as store:
        index = store(index_arcs(files))
        eligible = index.where("record_type = 'response' AND problem IS NULL").where(
            F.col("payload_bytes") >= min_revisit_bytes
        )
        first_capture = F.min_by(F.struct("record_id", "url", "date"), sort_key)
        originals = (
            eligible.groupBy("payload_digest")
            .agg(first_capture.alias("original"), F.count("*").alias("captures"))
            .where("captures > 1")
        )
        revisits = (
            join(eligible, originals, "payload_digest")
            .where("record_id != original.record_id")
            .groupBy("path")
            .agg(
                F.sort_array(F.collect_list(F.struct("offset", "original.*"))).alias(
                    "repeats"
                )
            )
        )
        file_stats = index.groupBy("path").agg(
            F.count("record_id").alias("records"),
            F.count("problem").alias("problems"),
            F.bit_xor(F.xxhash64(*index.columns)).alias("fingerprint"),
        )
        results = repartition_by_path(
            store(file_stats.join(revisits, "path", "left"))
        ).mapInArrow(
            partial(_write_files, folder_uri(spark, output_dir)),
            "arc_path string, path string, records bigint, revisits bigint, problems bigint",
        )
        return materialize(results)


def _record_id(path: str, fragment: int | str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{fragment}').urn}>"


def _record_type(record: ArcRecord, http_headers: bytes) -> str:
    return (
        "metadata"
        if record.describes_file
        else "response" if http_headers else "resource"
    )


def _index_rows(path: str) -> Iterator[dict]:
    with open_archive(path) as stream:
        for record in read_arc(stream):
            row = {"path": path, "offset": record.offset, "problem": record.problem}
            if record.fields:
                http_headers, payload = record.split()
                row |= {
                    "record_id": _record_id(path, record.offset),
                    "record_type": _record_type(record, http_headers),
                    "url": record.fields["url"],
                    "date": record.date,
                    "http_headers": http_headers.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "payload_digest": digest(payload),
                }
            yield row


def _write_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        arc_path = file["path"]
        originals = {row["offset"]: row for row in file["repeats"] or ()}
        stem = posixpath.basename(arc_path).removesuffix(".gz").removesuffix(".arc")
        # The hash makes the file name change whenever the source content or its revisits change.
        name = f"{stem}-{hashlib.sha256(repr(file).encode()).hexdigest()[:16]}.warc.gz"
        create_archive(f"{folder}/{name}", _warc_records(arc_path, name, originals))
        result = {
            "arc_path": arc_path,
            "path": f"{folder}/{name}",
            "records": file["records"],
        }
        result |= {"revisits": len(originals), "problems": file["problems"]}
        yield pa.RecordBatch.from_pylist([result])


def _warc_records(
    arc_path: str, name: str, originals: dict[int, dict]
) -> Iterator[bytes]:
    info_id = _record_id(arc_path, "warcinfo")
    with open_archive(arc_path) as stream:
        for i, record in enumerate(
            record for record in read_arc(stream) if record.fields
        ):
            if i == 0:
                info = {
                    "WARC-Type": "warcinfo",
                    "WARC-Record-ID": info_id,
                    "WARC-Filename": name,
                }
                info |= {
                    "WARC-Date": record.date,
                    "Content-Type": "application/warc-fields",
                }
                yield warc_record(info, WARC_INFO)
            yield _convert_record(
                record, arc_path, info_id, originals.get(record.offset)
            )


def _convert_record(
    record: ArcRecord, arc_path: str, info_id: str, original: dict | None
) -> bytes:
    http_headers, payload = record.split()
    present_fields = {
        name: value for name, value in record.fields.items() if value != "-"
    }
    headers = {
        "WARC-Type": _record_type(record, http_headers),
        "WARC-Record-ID": _record_id(arc_path, record.offset),
        "WARC-Warcinfo-ID": info_id,
        "WARC-Date": record.date,
        "WARC-Target-URI": record.fields["url"].replace(" ", "%20"),
        "WARC-Payload-Digest": digest(payload),
        "WARC-Truncated": record.problem and "unspecified",
        "Content-Type": (
            HTTP_RESPONSE if http_headers else present_fields.get("content_type")
        ),
        **{
            field: present_fields.get(name)
            for name, field in ARC_TO_WARC_FIELDS.items()
        },
    }
    if not original:
        return warc_record(headers, record.content)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"].replace(" ", "%20"),
        "WARC-Refers-To-Date": original["date"],
    }
    return warc_record(headers, http_headers)
