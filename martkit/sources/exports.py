"""Read source tables stored in a directory as `<name>.parquet` or `<name>.csv`."""

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martkit.sources.files import Location
from martkit.sources.schemas import RAW_TABLES, SCHEMAS

Tables = Mapping[str, DataFrame]

# One header row, quotes escaped by doubling, multiline fields, short records padded with nulls.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "mode": "PERMISSIVE"}

# Spark error conditions for missing or corrupt input.
READ_ERROR_PATTERN = re.compile(
    r"\[(FAILED_READ_FILE|PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA)\b"
)


def is_read_error(error: Exception) -> bool:
    """Return whether the error was caused by the input files rather than the cluster or query."""
    return bool(READ_ERROR_PATTERN.search(str(error)))


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or directory, matching columns to the schema by position."""
    return spark.read.csv(path, schema=schema, **CSV_OPTIONS)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory, using header names and inferring types from all rows."""
    return spark.read.csv(path, inferSchema=True, **CSV_OPTIONS)


class Export(Mapping[str, DataFrame]):
    """A mapping of source table names to DataFrames, each backed by a file or a directory.

    Tables are opened lazily on access, so a job requires only the tables it reads.
    Iteration yields the names of the nine raw tables.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.folder = Location(spark, str(source_dir))

    def __getitem__(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        parquet = self.folder / f"{name}.parquet"
        csv = self.folder / f"{name}.csv"
        if not parquet.exists() and csv.exists():
            return scan_csv(self.spark, csv.path, schema)
        return self.spark.read.schema(schema).parquet(parquet.path)

    def __contains__(self, name: object) -> bool:
        return name in SCHEMAS

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)
