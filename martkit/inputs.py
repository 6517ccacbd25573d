"""Resolve a job's `source_dir`, which is either an export of the source tables or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from martkit.ingest.bronze import read_latest_load
from martkit.ingest.raw_zone import RawZone
from martkit.sources.exports import Export
from martkit.sources.schemas import RAW_TABLES
from martkit.sources.tables import Warehouse


class Sources(Export):
    """Reads source tables from the latest loads, falling back to bronze tables, then the export."""

    def __init__(self, spark: SparkSession, source_dir: str):
        super().__init__(spark, source_dir)
        self._warehouse = Warehouse(spark, source_dir)
        self._has_loads = bool(RawZone.of(self._warehouse).dates())

    def __getitem__(self, name: str) -> DataFrame:
        if self._has_loads and name in RAW_TABLES:
            return read_latest_load(self._warehouse, name)
        if (bronze_table := self._warehouse.table("bronze", name)).exists():
            return bronze_table.read()
        return super().__getitem__(name)
