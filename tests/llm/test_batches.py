"""Tests for the size of the Arrow text batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F

from martkit.llm.batches import CHUNK_BYTES, TEXT_BATCH_CONFIG, configure_text_batches


def test_limits_batch_size_without_truncating_texts(spark):
    def measure_batches(batches):
        for batch in batches:
            lengths = [len(text) for text in batch["text"].to_pylist()]
            yield pa.record_batch({"total": [sum(lengths)], "longest": [max(lengths)]})

    session = spark.newSession()
    configure_text_batches(session)
    length = F.when(F.col("id") == 500, 5_000_000).otherwise(10_000)
    texts = session.range(1001, numPartitions=1).select(
        F.repeat(F.lit("a"), length).alias("text")
    )
    batch_stats = texts.mapInArrow(
        measure_batches, "total bigint, longest bigint"
    ).collect()
    assert sum(total for total, _ in batch_stats) == 15_000_000
    assert all(total - longest < CHUNK_BYTES for total, longest in batch_stats)


def test_preserves_user_configured_batch_sizes(spark):
    session = spark.newSession()
    for name in TEXT_BATCH_CONFIG:
        session.conf.set(name, "777")
    configure_text_batches(session)
    assert {session.conf.get(name) for name in TEXT_BATCH_CONFIG} == {"777"}
