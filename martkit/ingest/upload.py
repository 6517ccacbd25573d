"""Upload delivered files from the executors, writing one output file per input file.

Spark's text writer adds a line ending and chooses file names, but the raw zone must hold exactly
what was delivered. Tasks therefore stream the bytes directly through Arrow's file systems.
"""

import gzip
import hashlib
import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame

from martkit.ingest.streams import (
    FileOpener,
    blocks,
    detect_csv_format,
    map_files,
    resolve_uri,
    to_uri,
)
from martkit.session import register_module_by_value
from martkit.sources.files import Location

register_module_by_value(__name__)

FILE_SUFFIX = ".csv.gz"
GZIP_LEVEL = 1


def upload(files: DataFrame, root: Location, folder: Column) -> DataFrame:
    """Write every file to `<root>/<folder>/<file_id>-<digest>.<form>.csv.gz` once an action runs.

    Returns each file's metadata with its `folder`, `name`, `form` and an `error` message, null on
    success. Writes are atomic and idempotent (existing files are skipped), so tasks are safe to
    retry.
    """
    result_schema = "name string, form string, error string"
    return map_files(
        files.withColumn("folder", folder),
        partial(_upload_file, to_uri(root)),
        result_schema,
    )


def _upload_file(root_uri: str, open_file: FileOpener, file: dict) -> list[tuple]:
    digest = hashlib.sha256()

    def read_and_hash_blocks() -> Iterator[bytes]:
        for block in blocks(open_file):
            digest.update(block)
            yield block

    try:
        csv_format = detect_csv_format(read_and_hash_blocks())
        name = f"{file['file_id']}-{digest.hexdigest()[:16]}.{csv_format}{FILE_SUFFIX}"
        _create_file(root_uri, file["folder"], name, open_file)
    except OSError as error:
        return [(None, None, str(error))]
    return [(name, csv_format, None)]


def _create_file(root_uri: str, folder: str, name: str, open_file: FileOpener) -> None:
    fs, root = resolve_uri(root_uri)
    path, temp_path = (
        posixpath.join(root, folder, n) for n in (name, f"_draft-{uuid.uuid4().hex}")
    )
    if not fs.get_file_info(path).is_file:
        fs.create_dir(posixpath.dirname(path))
        with fs.open_output_stream(temp_path) as stream:
            with gzip.GzipFile("", "wb", GZIP_LEVEL, stream, mtime=0) as gzip_file:
                gzip_file.writelines(blocks(open_file))
        fs.move(temp_path, path)
