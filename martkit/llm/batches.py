"""Run NumPy code over Spark columns in chunks of bounded size."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from martkit.llm.ragged import Ragged

# Intermediate arrays use tens of bytes per byte of text.
CHUNK_BYTES = 2**21
# Spark's defaults (64 MB and 4,096 rows) are tuned for narrow rows, not whole documents.
TEXT_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Each vectored I/O thread retains an off-heap copy of the largest column chunk it has read.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def configure_text_batches(spark: SparkSession) -> None:
    """Configure small Parquet and Arrow batches for text data. Results are unaffected.

    A batch is copied off-heap several times on its way to a Python worker, and both processes
    tend to retain their peak allocation. The settings are not restored afterwards, because
    DataFrames are evaluated lazily. Values already set by the user are not overridden.
    """
    for key, value in TEXT_BATCH_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def chunk_bounds(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive row slices, each no larger than `limit` plus the size of its first row."""
    splits = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *splits.tolist(), len(sizes)])
    )


def text_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Iterate over chunks of about `CHUNK_BYTES` without splitting any text."""
    return (texts[chunk] for chunk in chunk_bounds(text_bytes(texts)))


def make_batch_udf(
    func: Callable,
    return_type: str,
    size_fn: Callable[[pa.Array], np.ndarray] = text_bytes,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Wrap `func`, which takes one Arrow array per column, as an Arrow UDF.

    `func` returns one value per row or, for a struct, a mapping of field names to such values.
    Batches are split into chunks by applying `size_fn` to their first column.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = chunk_bounds(size_fn(columns[0]), chunk_bytes)
        results = (func(*[column[chunk] for column in columns]) for chunk in chunks)
        return pa.concat_arrays([_as_arrow(result, arrow_type) for result in results])

    apply.__name__ = getattr(func, "func", func).__name__.strip("_")
    return F.arrow_udf(apply, spark_type)


def _as_arrow(values, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, Mapping):
        fields = [_as_arrow(values[field.name], field.type) for field in arrow_type]
        return pa.StructArray.from_arrays(fields, fields=list(arrow_type))
    if isinstance(values, Ragged):
        values = values.to_arrow()
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


# Counts are shuffled in stripes of this many cells to spread the aggregation across tasks.
STRIPE_CELLS = 2048
STRIPE_SCHEMA = "stripe int, cells array<smallint>, counts array<bigint>"


def aggregate_counts(
    df: DataFrame,
    shape: tuple[int, ...],
    update_fn: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate counts over all rows into a fixed-shape array; `update_fn` adds a batch in place.

    Tasks emit only their nonzero cells, which are summed on the executors. The driver collects at
    most one array of `shape`, regardless of the number of rows and tasks.
    """
    stripes = (
        df.mapInArrow(_make_accumulator(shape, update_fn), STRIPE_SCHEMA)
        .repartition("stripe")
        .mapInArrow(_make_accumulator(shape, _add_stripes), STRIPE_SCHEMA)
    )
    totals = np.zeros(shape, np.int64)
    for batch in stripes.toArrow().to_batches(max_chunksize=256):
        _add_stripes(totals, batch)
    return totals


def _make_accumulator(shape: tuple[int, ...], update_fn: Callable) -> Callable:
    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            update_fn(totals, batch)
        nonzero = np.flatnonzero(totals)
        stripes, lengths = np.unique(nonzero // STRIPE_CELLS, return_counts=True)
        cells = Ragged.from_lengths((nonzero % STRIPE_CELLS).astype(np.int16), lengths)
        counts = cells.holding(totals.ravel()[nonzero])
        columns = [pa.array(stripes, pa.int32()), cells.to_arrow(), counts.to_arrow()]
        yield pa.record_batch(columns, ["stripe", "cells", "counts"])

    return accumulate


def _add_stripes(totals: np.ndarray, batch: pa.RecordBatch) -> None:
    cells = Ragged.from_arrow(batch["cells"])
    counts = Ragged.from_arrow(batch["counts"])
    for stripe, indices, values in zip(
        batch["stripe"].to_pylist(), cells, counts, strict=True
    ):
        totals.ravel()[stripe * STRIPE_CELLS :][indices] += values
