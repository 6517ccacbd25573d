"""Small metadata files (commits, manifests, reports) on any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from bisect import bisect_left
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path or URI, resolved with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, posixpath.join(self.path, name))

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self._resolve()
        return fs.isDirectory(path)

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def delete_on_exit(self) -> None:
        """Mark this path for deletion on application exit. Use only on paths this run created."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)

    def delete(self) -> None:
        """Delete this path recursively. Use only on paths this run created."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raises FileExistsError instead of overwriting."""
        fs, path = self._resolve()
        parent_dir = Location(self.spark, posixpath.dirname(self.path))
        _, temp_path = (parent_dir / f"_draft-{uuid.uuid4().hex}")._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path} was written by another run")


@dataclass(frozen=True)
class Journal:
    """An append-only log of numbered JSON files in a directory. The latest is the current state."""

    folder: Location

    def latest(self) -> dict | None:
        """Return the latest entry, with its `sequence` and `written_at`, or None if empty."""
        # Sequences are contiguous, so exponential search finds the last without listing every file.
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        first_unused = bisect_left(
            range(upper_bound), True, upper_bound // 2 + 1, key=self._is_free
        )
        return (
            json.loads(self._entry(first_unused - 1).read_text())
            if first_unused > 1
            else None
        )

    def append(self, document: dict, sequence: int | None = None) -> dict:
        """Append a document. Pass `sequence` to fail if a concurrent writer has already used it."""
        sequence = sequence or next_sequence(self.latest())
        entry = {
            **document,
            "sequence": sequence,
            "written_at": datetime.now(UTC).isoformat(),
        }
        text = json.dumps(entry, indent=2, ensure_ascii=False, default=str)
        self._entry(sequence).create_text(text)
        return entry

    def _entry(self, sequence: int) -> Location:
        return self.folder / f"{sequence:010d}.json"

    def _is_free(self, sequence: int) -> bool:
        return not self._entry(sequence).exists()


def next_sequence(latest_entry: dict | None) -> int:
    """Return the sequence number that follows `latest_entry`, or 1 for an empty journal."""
    return latest_entry["sequence"] + 1 if latest_entry else 1
