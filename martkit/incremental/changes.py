"""Version resolution and batching for the order change feed."""

import math
from collections.abc import Callable, Sequence
from datetime import date
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.operators.joins import join, key_filter
from martkit.sources.schemas import ORDER_COLUMNS
from martkit.sources.tables import StoredTable

# Changes to an order are sequenced by these columns, regardless of arrival time.
VERSION_COLUMNS = ("changed_at", "change_id")
CATCH_UP_BATCHES = 3


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the order and version columns of the latest change for each order."""
    latest = F.max(F.struct(*VERSION_COLUMNS, *ORDER_COLUMNS[1:])).alias("latest")
    latest_changes = (
        changes.where("order_id IS NOT NULL").groupBy("order_id").agg(latest)
    )
    return latest_changes.select("order_id", "latest.*").select(
        *ORDER_COLUMNS, *VERSION_COLUMNS
    )


def with_null_version(df: DataFrame) -> DataFrame:
    """Add null version columns to initial snapshot rows so that any change supersedes them."""
    return df.withColumns(
        {
            "changed_at": F.lit(None).cast("timestamp_ntz"),
            "change_id": F.lit(None).cast("bigint"),
        }
    )


def filter_newer_changes(
    changes: DataFrame, table: StoredTable, *extra_aggs: Column
) -> DataFrame:
    """Return each order's latest change if the order is new or its stored version is older.

    `extra_aggs` are computed over each order's stored rows and added to the result.
    """
    version = F.struct(
        *[F.max(name).alias(name) for name in VERSION_COLUMNS]
    )  # one version per order
    stored_df = table.read(keep=key_filter(changes, "order_id"))
    stored_versions = stored_df.groupBy("order_id").agg(
        version.alias("held"), *extra_aggs
    )
    is_newer = F.col("held").isNull() | (F.struct(*VERSION_COLUMNS) > F.col("held"))
    return (
        get_latest_changes(changes)
        .join(stored_versions, "order_id", "left")
        .where(is_newer)
        .drop("held")
    )


def apply_order_changes(raw_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the latest changes into the orders, dropping rows with a null `order_id`."""
    latest_changes = get_latest_changes(changes).select(*ORDER_COLUMNS)
    unchanged_orders = join(
        raw_orders.where("order_id IS NOT NULL"),
        latest_changes,
        "order_id",
        "left_anti",
    )
    return unchanged_orders.unionByName(latest_changes)


class PendingLoads:
    """Tracks new or modified load dates that a table has yet to apply, and their `changes`.

    The table properties store a fingerprint of each applied load date. A date that is backfilled,
    corrected or appended to is therefore reprocessed, regardless of its age.
    """

    def __init__(self, table: StoredTable, feed: DataFrame):
        fingerprint = F.sum(F.xxhash64("change_id").cast("decimal(38)")).cast("string")
        loads = (
            feed.groupBy(F.col("load_date").cast("string")).agg(fingerprint).collect()
        )
        self._feed = feed
        self._applied = table.properties().get("applied", {})
        self._pending = sorted(
            tuple(load) for load in loads if self._applied.get(load[0]) != load[1]
        )
        self.changes = self._of_days(self._pending)

    def __bool__(self) -> bool:
        return bool(self._pending)

    def apply(
        self, apply_batch: Callable[[DataFrame, dict], None], batches: int
    ) -> None:
        """Process pending load dates, oldest first, in up to `batches` batches.

        `apply_batch` receives the batch and checkpoint metadata to commit with its write, so a
        restart resumes after the last completed batch.
        """
        for loads in batched(
            self._pending, math.ceil(len(self._pending) / batches) or 1
        ):
            self._applied = self._applied | dict(loads)
            apply_batch(self._of_days(loads), {"applied": self._applied})

    def _of_days(self, loads: Sequence[tuple[str, str]]) -> DataFrame:
        return self._feed.where(
            F.col("load_date").isin([date.fromisoformat(d) for d, _ in loads])
        )
