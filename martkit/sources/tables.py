"""Parquet tables with atomic writes.

Spark's overwrite mode deletes a table before it writes the new one, so a failed run would lose
the data. Here every write goes to its own directory, and a small commit file then lists the
directories that make up the table. Readers use the latest commit, and nothing is ever deleted:
`unused_folders` tells a retention job what it may expire.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.functions.basics import quoted
from martkit.operators.joins import join
from martkit.operators.sizes import broadcast_if_small
from martkit.sources.files import Journal, Location, next_sequence
from martkit.sources.scratch import new_scratch_location

WRITE, REMOVED = "_write", "_removed"
MAX_PATCHES = 16
# Default codec, unless the session sets one. Tables are mostly IDs, which Snappy can't compress.
CODEC_SETTING = "spark.sql.parquet.compression.codec"
CODEC = "zstd"


class StoredTable:
    """A Parquet table backed by a commit log. Supports one writer at a time.

    Every write takes `properties`, small JSON metadata that is committed atomically with the rows.
    A restarted job reads it to determine exactly which batches are already committed.
    """

    def __init__(self, location: Location):
        self.location = location
        self._commits = Journal(location / "_commits")

    def exists(self) -> bool:
        return self._commits.latest() is not None

    def properties(self) -> dict:
        """Return the properties of the latest commit, or an empty dict for a new table."""
        return (self._commits.latest() or {}).get("properties", {})

    def read(
        self, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return the current snapshot. Later writes don't affect the returned DataFrame.

        `keep` filters rows by key before patches are merged, so excluded rows are never shuffled.
        """
        commit = self._commits.latest()
        if commit is None:
            raise FileNotFoundError(f"no table is stored at {self.location.path}")
        schema = StructType.fromJson(commit["schema"])
        rows = keep(self._scan(commit["parts"], schema))
        if commit["patches"]:
            key = commit["key"]
            patches = self._scan(commit["patches"], schema)
            patch_keys = broadcast_if_small(patches.select(*key))
            rows = join(rows, patch_keys, key, "left_anti", nulls_match=True)
            patches = keep(patches)
            if len(commit["patches"]) > 1:
                latest_writes = patches.groupBy(*key).agg(F.max(WRITE).alias(WRITE))
                patches = join(
                    patches, latest_writes, [*key, WRITE], "left_semi", nulls_match=True
                )
            rows = rows.unionByName(patches.where(F.col(REMOVED).isNull()))
        return rows.select(*schema.names)

    def as_sql(self, without: Sequence[str] = ()) -> str:
        """Return a SQL query for the current snapshot. Only valid if no keys have been deleted."""
        commit = self._commits.latest()
        column_names = StructType.fromJson(commit["schema"]).names
        columns = ", ".join(
            quoted(name) for name in column_names if name not in without
        )

        def build_scan_sql(folder: str) -> str:
            return f"SELECT {columns} FROM parquet.{quoted((self.location / folder).qualified())}"

        query = " UNION ALL ".join(map(build_scan_sql, commit["parts"]))
        for patch in map(build_scan_sql, commit["patches"]):
            condition = " AND ".join(
                f"a.{name} <=> b.{name}" for name in map(quoted, commit["key"])
            )
            query = f"SELECT * FROM ({query}) a ANTI JOIN ({patch}) b ON {condition} UNION ALL {patch}"
        return query

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        properties: dict | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table with `rows` and return the new snapshot."""
        sequence = next_sequence(self._commits.latest())
        self.switch(self.stage(rows, partition_by, properties), sequence)
        return self.read()

    def stage(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        properties: dict | None = None,
    ) -> dict:
        """Write `rows` without making them visible, and return the pending commit for `switch`."""
        metadata = {
            "schema": rows.schema.jsonValue(),
            "partition_by": list(partition_by),
            "parts": [],
            "patches": [],
        }
        return self._write(
            rows, metadata, "parts", next_sequence(self._commits.latest()), properties
        )

    def switch(self, commit: dict, sequence: int | None = None) -> None:
        """Publish a staged commit as the table's current snapshot."""
        self._commits.append(commit, sequence)

    def append(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        properties: dict | None = None,
    ) -> None:
        """Append rows. The first write creates the table and determines its partitioning."""
        commit = self._commits.latest()
        if commit is None:
            self.replace(rows, partition_by, properties)
        elif commit["patches"]:
            self.replace(
                self.read().unionByName(rows), commit["partition_by"], properties
            )
        else:
            self._commit(rows, commit, "parts", next_sequence(commit), properties)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        removed: DataFrame | None = None,
        properties: dict | None = None,
    ) -> None:
        """Upsert `rows`, replacing all stored rows with the same key, and delete `removed` keys.

        Only the given rows are written, as a patch that is merged on read. The table is
        compacted once it has `MAX_PATCHES` patches, which keeps reads cheap.
        """
        commit = self._commits.latest()
        if commit is None:
            self.replace(rows, properties=properties)
            return
        if commit["patches"] and commit["key"] != list(key):
            raise ValueError(f"{self.location.path} is keyed by {commit['key']}")
        if removed is not None:
            tombstones = removed.select(*key, F.lit(True).alias(REMOVED))
            rows = rows.unionByName(tombstones, allowMissingColumns=True)
        metadata = {**commit, "key": list(key)}
        self._commit(rows, metadata, "patches", next_sequence(commit), properties)
        if len(commit["patches"]) + 1 >= MAX_PATCHES:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table into a single directory. The scan also coalesces small files."""
        commit = self._commits.latest()
        metadata = {**commit, "parts": [], "patches": []}
        self._commit(
            self.read(), metadata, "parts", next_sequence(commit), commit["properties"]
        )

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and uncommitted writes, which no new reader will open."""
        commit = self._commits.latest() or {"parts": [], "patches": []}
        data_folders = {
            name for name in self.location.names() if name.startswith(f"{WRITE}=")
        }
        unreferenced = data_folders - {*commit["parts"], *commit["patches"]}
        return [(self.location / name).path for name in sorted(unreferenced)]

    def _commit(
        self,
        rows: DataFrame,
        metadata: dict,
        section: str,
        sequence: int,
        properties: dict | None,
    ) -> None:
        self.switch(
            self._write(rows, metadata, section, sequence, properties), sequence
        )

    def _write(
        self,
        rows: DataFrame,
        metadata: dict,
        section: str,
        sequence: int,
        properties: dict | None,
    ) -> dict:
        folder = f"{WRITE}={sequence:010d}-{uuid.uuid4().hex}"
        writer = rows.write.option(
            "compression", rows.sparkSession.conf.get(CODEC_SETTING, CODEC)
        )
        writer.parquet(
            (self.location / folder).path, partitionBy=metadata["partition_by"]
        )
        return {
            **metadata,
            section: [*metadata[section], folder],
            "properties": properties or {},
        }

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        read_schema = (
            StructType(list(schema)).add(REMOVED, "boolean").add(WRITE, "string")
        )
        reader = self.location.spark.read.schema(read_schema).option(
            "basePath", self.location.path
        )
        rows = reader.parquet(*[(self.location / folder).path for folder in folders])
        return rows.withColumn(WRITE, F.substring_index(WRITE, "-", 1).cast("bigint"))


class Warehouse:
    """An output location, laid out as `<layer>/<name>`.

    Without `output_dir` it uses a new directory under `spark.checkpoint.dir`, which suits a one-off
    run. Pass the same `output_dir` again to refresh or resume.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, str(output_dir))
            if output_dir
            else new_scratch_location(spark, "run")
        )

    def table(self, layer: str, name: str) -> StoredTable:
        return StoredTable(self.root / layer / name)

    def reports(self, name: str) -> Journal:
        """Return the journal for the named report, with one JSON document per run."""
        return Journal(self.root / "reports" / name)

    def register_views(self, layers: Sequence[str] = ("silver", "gold")) -> None:
        """Register the current snapshot of each table in `layers` as a temp view under its name."""
        for layer in layers:
            for name in (self.root / layer).names():
                if (table := self.table(layer, name)).exists():
                    table.read().createOrReplaceTempView(name)
