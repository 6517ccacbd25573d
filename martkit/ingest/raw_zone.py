"""The raw zone: unmodified delivered files, partitioned by table and load date.

    <table>/year=2025/month=01/day=31/<file_id>-<digest>.<form>.csv.gz
    _landings/<id>/                     file metadata for one landing, as Parquet
    _manifests/2025-01-31/<sequence>.json

Files are content-addressed, so a redelivered file is stored only once. A date's latest manifest
points to the current landing for each table. Reloading a date is therefore atomic, and readers
never see a partial load. `superseded_files` lists the files that a retention job may delete.
"""

import logging
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from martkit.functions.times import parse_date
from martkit.ingest.delivery import FILE_KEY, process_changed_files
from martkit.ingest.streams import IRREGULAR, PLAIN
from martkit.ingest.upload import FILE_SUFFIX, upload
from martkit.operators.frames import literal_rows
from martkit.operators.sizes import MB
from martkit.sources.files import Journal, Location
from martkit.sources.tables import Warehouse

log = logging.getLogger(__name__)

LANDED_SCHEMA = (
    "file_id bigint, load_date string, table_name string, fingerprint bigint, bytes bigint,"
    " folder string, name string, form string, error string"
)
RESULT_COLUMNS = (
    "load_date",
    "table_name",
    "status",
    "folder",
    "file_count",
    "size_mb",
)


def date_partition_path(table: Column) -> Column:
    """Build `<table>/year=YYYY/month=MM/day=DD` from `load_date`; null if the date is invalid."""
    partition_suffix = F.regexp_replace(
        "load_date", r"(\d+)-(\d+)-(\d+)", "/year=$1/month=$2/day=$3"
    )
    return F.when(
        parse_date("load_date").isNotNull(), F.concat(table, partition_suffix)
    )


def _safe_folder_name(column_name: str) -> Column:
    """Percent-encode a column to prevent path traversal, glob expansion and hidden folders."""
    encoded = F.url_encode(column_name)
    for pattern, replacement in {
        r"\*": "%2A",
        r"^\.": "%2E",
        "^_": "%5F",
        "^$": "%",
    }.items():
        encoded = F.regexp_replace(encoded, pattern, replacement)
    return encoded


@dataclass(frozen=True)
class Load:
    """A table's current delivery for one date. `digest` is a hash of its set of files."""

    load_date: str
    table_name: str
    landing: str
    path: str
    digest: int
    plain_files: int
    irregular_files: int


class RawZone:
    """Lands deliveries at a storage location and tracks which loads are current."""

    def __init__(self, location: Location):
        self.location = location

    @classmethod
    def of(cls, warehouse: Warehouse) -> "RawZone":
        return cls(warehouse.root / "raw")

    def manifests(self, load_date: str) -> Journal:
        return Journal(self.location / "_manifests" / load_date)

    def dates(self) -> list[str]:
        return (self.location / "_manifests").names()

    def land(
        self,
        files: DataFrame,
        partial: bool = False,
        notes: Mapping[str, dict] | None = None,
    ) -> DataFrame:
        """Land delivered files and write a manifest per date.

        Returns one row per load date and table, with status 'uploaded', 'rejected' (invalid date)
        or 'failed' (storage error). The files replace the entire delivery for their dates or, if
        `partial`, only their own tables. A failed table keeps its previous delivery and doesn't
        block the others. Unchanged files aren't uploaded again. `notes` maps dates to extra
        manifest entries; those dates are replaced even if they have no files.
        """
        spark = files.sparkSession
        landing_id = uuid.uuid4().hex
        current_files = None
        files = files.select(*FILE_KEY, "bytes", "content", "path")
        folder = date_partition_path(_safe_folder_name("table_name"))
        accepted = files.where(folder.isNotNull())
        rejected = files.where(folder.isNull())
        if self.dates():
            current_files = self.files_of(
                self.loads(accepted.agg(F.collect_set("load_date")).first()[0])
            )
        landed = process_changed_files(
            accepted, current_files, lambda df: upload(df, self.location, folder)
        )
        metadata_path = (self.location / "_landings" / landing_id).path
        landed.unionByName(rejected.drop("content", "path"), True).write.parquet(
            metadata_path
        )

        loads = _summarize(spark.read.schema(LANDED_SCHEMA).parquet(metadata_path))
        by_date = defaultdict(list, {load_date: [] for load_date in notes or ()})
        for load in loads.where(
            "status != 'rejected'"
        ).collect():  # One row per manifest entry
            by_date[load.load_date].append(load)
        for load_date, entries in by_date.items():
            manifest = self._manifest(load_date, landing_id, sorted(entries), partial)
            self.manifests(load_date).append(
                manifest | (notes or {}).get(load_date, {})
            )
        return loads.select(*RESULT_COLUMNS)

    def loads(self, dates: Iterable[str] | None = None) -> Iterator[Load]:
        """Yield the current loads for `dates` (all by default), reading manifests lazily."""
        for load_date in self.dates() if dates is None else dates:
            for table_name, entry in self._current(load_date).items():
                yield Load(load_date, table_name, **entry)

    def latest_load(self, table_name: str, up_to: date | None = None) -> list[Load]:
        """Return the table's latest load on or before `up_to` as a list, empty if there is none."""
        dates = [
            day
            for day in reversed(self.dates())
            if not up_to or day <= up_to.isoformat()
        ]
        return next(
            ([load] for load in self.loads(dates) if load.table_name == table_name), []
        )

    def files_of(self, loads: Iterable[Load]) -> DataFrame:
        """Return one row per file in the given loads, with its `folder`, `name` and `form`."""
        spark = self.location.spark
        load_keys = [(load.landing, load.path) for load in loads]
        if not load_keys:
            return literal_rows(spark, [], LANDED_SCHEMA)
        metadata_paths = {
            (self.location / "_landings" / landing_id).path
            for landing_id, _ in load_keys
        }
        landing_id = F.element_at(F.split("_metadata.file_path", "/"), -2)
        files = (
            spark.read.schema(LANDED_SCHEMA)
            .parquet(*metadata_paths)
            .withColumn("landing", landing_id)
        )
        keys_df = literal_rows(spark, load_keys, "landing string, folder string")
        return files.join(keys_df, keys_df.columns, "left_semi").drop("landing")

    def superseded_files(self) -> DataFrame:
        """Return the `path` of every stored file that no current load references."""
        options = {"pathGlobFilter": f"*{FILE_SUFFIX}", "recursiveFileLookup": True}
        stored_files = self.location.spark.read.load(
            self.location.path, "binaryFile", **options
        )
        path = F.concat_ws(
            "/", F.lit(self.location.qualified()), "folder", "name"
        ).alias("path")
        return stored_files.select("path").subtract(
            self.files_of(self.loads()).select(path)
        )

    def _current(self, load_date: str) -> dict[str, dict]:
        return (self.manifests(load_date).latest() or {}).get("current", {})

    def _manifest(
        self, load_date: str, landing_id: str, loads: list[Row], partial: bool
    ) -> dict:
        uploaded = [load for load in loads if load.status == "uploaded"]
        failed = {
            load.table_name: load.message for load in loads if load.status == "failed"
        }
        if failed:
            log.warning("loads of %s failed: %s", load_date, failed)
        previous = self._current(load_date)
        current = {
            name: entry for name, entry in previous.items() if partial or name in failed
        }
        for load in uploaded:
            load_fields = ("path", "digest", "plain_files", "irregular_files")
            current[load.table_name] = {
                "landing": landing_id,
                **{key: load[key] for key in load_fields},
            }
        summary_fields = ("status", "message", "file_count", "size_mb")
        return {
            "load_date": load_date,
            "location": self.location.qualified(),
            "tables": {
                load.table_name: {key: load[key] for key in summary_fields}
                for load in loads
            },
            "total_tables": len(loads),
            "successful_uploads": len(uploaded),
            "failed_uploads": len(failed),
            "uploaded_mb": sum(load.size_mb for load in uploaded),
            "current": current,
        }


def _summarize(landed_files: DataFrame) -> DataFrame:
    folder = date_partition_path(F.col("table_name"))
    status = F.when(folder.isNull(), "rejected").when(F.count("error") > 0, "failed")
    return landed_files.groupBy("load_date", "table_name").agg(
        status.otherwise("uploaded").alias("status"),
        folder.alias("folder"),
        F.count("*").alias("file_count"),
        (F.sum("bytes") / MB).alias("size_mb"),
        F.min("error").alias("message"),
        F.min("folder").alias("path"),
        F.bit_xor(F.xxhash64("name")).alias("digest"),
        *[
            F.count_if(F.col("form") == fmt).alias(f"{fmt}_files")
            for fmt in (PLAIN, IRREGULAR)
        ],
    )
