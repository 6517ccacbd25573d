"""Tests for the on-disk size of warehouse tables."""

from pyspark.sql import functions as F

from martkit.session import using_settings
from martkit.sources.tables import Warehouse


def test_ids_are_compressed_unless_session_disables_compression(spark, tmp_path):
    def write_and_measure_bytes(table_name: str) -> int:
        Warehouse(spark, tmp_path).table("silver", table_name).replace(synthetic_ids_df)
        return sum(
            file.stat().st_size
            for file in (tmp_path / "silver" / table_name).rglob("*.parquet")
        )

    synthetic_ids_df = spark.range(20_000).select(
        F.md5(F.col("id").cast("string")).alias("id")
    )
    assert write_and_measure_bytes("default") < 20_000 * 22
    with using_settings(spark, {"spark.sql.parquet.compression.codec": "none"}):
        assert write_and_measure_bytes("chosen") > 20_000 * 32
