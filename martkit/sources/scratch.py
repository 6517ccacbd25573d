"""Store intermediate results in the shared checkpoint directory, so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.sizes import prevent_large_broadcast
from martkit.session import using_settings
from martkit.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Store = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    context = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="martkit-"))
        path = context.getCheckpointDir()
    return Location(spark, path)


def new_scratch_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the checkpoint directory."""
    return get_checkpoint_dir(spark) / "martkit" / f"{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read it back to truncate lineage.

    The files are deleted when the application exits. Parquet is preferred to `checkpoint()`
    because it supports column pruning and gives the planner size statistics for choosing a join
    strategy. Broadcasting is prevented when compression of repeated values makes that size
    misleading.
    """
    location = new_scratch_location(rows.sparkSession, "step")
    materialized_df = _write(rows, location)
    location.delete_on_exit()
    return materialized_df


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `materialize` whose files are deleted when the context exits.

    Shuffle files are cleaned up as soon as each query finishes, so a multi-step job needs only
    enough shuffle disk space for its largest step.
    """
    workspace_dir = new_scratch_location(spark, "work")
    try:
        with using_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
            yield lambda rows: _write(rows, workspace_dir / uuid.uuid4().hex)
    finally:
        workspace_dir.delete()


def _write(rows: DataFrame, location: Location) -> DataFrame:
    rows.write.parquet(location.path)
    return prevent_large_broadcast(
        rows.sparkSession.read.schema(rows.schema).parquet(location.path),
        location.size(),
    )
