"""Stream archive files inside Spark tasks, so that no file has to fit in memory."""

import gzip
import io
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.ingest.streams import resolve_uri, to_uri
from martkit.sources.files import Location

GZIP_MAGIC = b"\x1f\x8b"
READ_BYTES = 2**20


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{arc,arc.gz}"
) -> DataFrame:
    """Recursively list matching files as URIs in a `path` column, without opening them."""
    options = {"pathGlobFilter": pattern, "recursiveFileLookup": True}
    files = spark.read.load(folder, "binaryFile", **options)
    return files.select(F.col("_metadata.file_path").alias("path"))


def folder_uri(spark: SparkSession, folder: str) -> str:
    return to_uri(Location(spark, str(folder)))


def repartition_by_path(files: DataFrame) -> DataFrame:
    """Repartition by `path` with an explicit partition count.

    Rows are small but expensive to process, so Spark must not coalesce the partitions by size.
    """
    spark = files.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), "path"
    )


@contextmanager
def open_archive(uri: str) -> Iterator[BinaryIO]:
    """Open a file for reading, decompressing whole-file or per-record gzip if present."""
    fs, path = resolve_uri(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), READ_BYTES
    ) as stream:
        is_gzipped = stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC)
        yield gzip.GzipFile(fileobj=stream) if is_gzipped else stream


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length can't cause a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, READ_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def create_archive(
    uri: str, records: Iterable[bytes], compression_level: int = 1
) -> None:
    """Write each record as a separate gzip member, so that readers can seek to it.

    The write is atomic and is skipped if the file already exists, so it is safe to retry a task
    or resume a job.
    """
    fs, path = resolve_uri(uri)
    if fs.get_file_info(path).is_file:
        return
    folder = posixpath.dirname(path)
    temp_path = posixpath.join(folder, f"_draft-{uuid.uuid4().hex}")
    fs.create_dir(folder)
    with fs.open_output_stream(temp_path, buffer_size=READ_BYTES) as stream:
        for record in records:
            stream.write(gzip.compress(record, compression_level, mtime=0))
    fs.move(temp_path, path)
