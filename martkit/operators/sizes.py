"""DataFrame size estimation for broadcast and repartitioning decisions.

File sizes are unreliable because repetitive data compresses well, so sizes are computed from rows.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from martkit.functions.basics import quoted
from martkit.session import using_settings

MB = 2**20
FIXED_WIDTH_BYTES = 8

# A hash table takes several times the size of its values, so the limit is also capped by heap size.
BROADCAST_BYTES = 96 * MB
BROADCAST_HEAP_SHARE = 0.02
# Spark auto-broadcasts up to 10 MB of files, or more after column pruning, but not this much.
LARGE_FILE_BYTES = 256 * MB
# Above this ratio of in-memory size to file size, Spark's planner underestimates a table.
TYPICAL_COMPRESSION_RATIO = 16

MEASURED_BROADCASTS_KEY = "spark.martkit.measuredBroadcasts"
NO_BROADCAST_SETTINGS = {
    MEASURED_BROADCASTS_KEY: "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def row_bytes(schema: StructType) -> Column:
    """Return an expression for a row's uncompressed size, including nested arrays and structs."""
    return F.expr(_fields_bytes("", schema))


def _fields_bytes(prefix: str, fields: StructType) -> str:
    size_exprs = [
        _value_bytes(prefix + quoted(field.name), field.dataType) for field in fields
    ]
    return " + ".join(["0L", *size_exprs])


def _value_bytes(value_expr: str, kind: DataType) -> str:
    match kind:
        case StringType() | BinaryType():
            return f"coalesce(octet_length({value_expr}), 0)"
        case StructType():
            return _fields_bytes(f"{value_expr}.", kind)
        case ArrayType(
            elementType=StringType() | BinaryType() | StructType() | ArrayType()
        ):
            merge_expr = (
                f"(_total, _part) -> _total + {_value_bytes('_part', kind.elementType)}"
            )
            return f"coalesce(aggregate({value_expr}, 0L, {merge_expr}), 0)"
        case ArrayType():
            return f"coalesce({FIXED_WIDTH_BYTES}L * array_size({value_expr}), 0)"
    return str(FIXED_WIDTH_BYTES)


def table_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the DataFrame's in-memory size."""
    return F.sum(row_bytes(rows.schema) + FIXED_WIDTH_BYTES * len(rows.columns))


def without_broadcasts(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable broadcast joins for queries planned and executed within the context."""
    return using_settings(spark, NO_BROADCAST_SETTINGS)


def broadcast_limit(spark: SparkSession) -> float:
    if spark.conf.get(MEASURED_BROADCASTS_KEY, None) == "false":
        return -1
    max_heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    return min(BROADCAST_BYTES, max_heap_bytes * BROADCAST_HEAP_SHARE)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if the measured size is within the limit, or else a sort-merge join."""
    size_bytes = rows.agg(table_bytes(rows)).first()[0] or 0
    return rows.hint(
        "broadcast" if size_bytes <= broadcast_limit(rows.sparkSession) else "merge"
    )


def prevent_large_broadcast(df: DataFrame, file_bytes: int) -> DataFrame:
    """Prevent auto-broadcast of a large, highly compressed table and DataFrames derived from it."""
    if file_bytes > LARGE_FILE_BYTES:
        return df
    size_bytes = df.agg(table_bytes(df)).first()[0] or 0
    max_safe_bytes = max(
        broadcast_limit(df.sparkSession), TYPICAL_COMPRESSION_RATIO * file_bytes
    )
    return df if size_bytes <= max_safe_bytes else df.hint("merge")


def spread(rows: DataFrame, *columns: str) -> DataFrame:
    """Repartition to parallelize expensive per-row work if there are fewer input files than cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *columns)
        if len(rows.inputFiles()) < parallelism
        else rows
    )
