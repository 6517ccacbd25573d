"""Streaming transformations and sinks for order items, from tables and incoming CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.classifiers import seller_tier
from martkit.functions.exact import sum_money
from martkit.ingest.delivery import read_with_schema, profile_files, skipped_files
from martkit.ingest.raw_zone import date_partition_path
from martkit.ingest.upload import upload
from martkit.models.staging import clean_order_items
from martkit.sources.files import Location
from martkit.sources.schemas import RAW_SCHEMAS
from martkit.sources.tables import StoredTable
from martkit.streaming.runner import FILES_PER_BATCH, file_stream, is_new_batch

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILE_PATH_PATTERN = (
    r"/year=(\d+)/month=(\d+)/day=(\d+)/(-?\d+)(?:-\w+\.\w+)?\.csv[^/]*$"
)


def aggregate_seller_totals(raw_order_items: DataFrame) -> DataFrame:
    """Compute each seller's distinct order count, units sold, revenue and tier.

    Streaming doesn't support distinct counts, and a set of orders per seller would grow without
    bound. Instead, (seller, order) pairs are deduplicated and unioned in as extra rows to count.
    """
    items = clean_order_items(raw_order_items)
    seller_orders = items.select("seller_id", "order_id").dropDuplicates()
    return (
        items.select("seller_id", "price")
        .unionByName(seller_orders, allowMissingColumns=True)
        .groupBy("seller_id")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.count_if(F.col("order_id").isNull()).alias("total_items_sold"),
            sum_money("price").alias("total_revenue"),
        )
        .withColumn("seller_tier", seller_tier("total_revenue"))
    )


def deliver_to_inbox(files: DataFrame, inbox: Location, table_name: str) -> None:
    """Upload a table's files with valid dates to its date partitions, keeping existing files."""
    partition_path = date_partition_path(F.lit(table_name))
    valid_files = files.where(
        (F.col("table_name") == table_name) & partition_path.isNotNull()
    )
    (inbox / table_name).make_folder()
    if (
        error := upload(valid_files, inbox, partition_path)
        .agg(F.min("error"))
        .first()[0]
    ):
        raise OSError(error)


def stream_inbox_files(
    inbox: Location, table_name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the `file_id`, `load_date` and `path` of the table's new inbox files.

    The stream carries only file metadata. Each batch then reads its files record by record.
    """
    reader = (
        file_stream(inbox.spark, files_per_batch)
        .format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
    )
    files = reader.load((inbox / table_name).path, recursiveFileLookup=True)
    year, month, day, file_id = (
        F.regexp_extract("_metadata.file_path", FILE_PATH_PATTERN, group)
        for group in (1, 2, 3, 4)
    )
    return files.select(
        file_id.cast("bigint").alias("file_id"),
        F.make_date(year, month, day).alias("load_date"),
        F.lit(None).cast("string").alias("content"),
        F.col("_metadata.file_path").alias("path"),
    )


def append_items(
    items: StoredTable, skipped: StoredTable, files: DataFrame, batch_id: int
) -> None:
    """Append cleaned records from a batch of item files, and log malformed files in `skipped`."""
    progress = {"batch": batch_id}
    if is_new_batch(skipped, batch_id):
        malformed_files = skipped_files(
            profile_files(files).select("file_id", "load_date", "form")
        )
        skipped.append(malformed_files.hint("rebalance"), properties=progress)
    if is_new_batch(items, batch_id):
        records = clean_order_items(
            read_with_schema(files, RAW_SCHEMAS["raw_order_items"])
        )
        items.append(records.hint("rebalance", "load_date"), ["load_date"], progress)
