"""Helpers for document tables, which have `doc_id`, `text` and any number of other columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.sparse import sparse_join
from martkit.operators.joins import join
from martkit.sources.files import Location
from martkit.sources.scratch import materialize

ROW_COLUMN = "row"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the `<name>.parquet` file or directory from any filesystem that Spark supports."""
    return spark.read.parquet(
        (Location(spark, str(source_dir)) / f"{name}.parquet").path
    )


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def string(name: str) -> Column:
    """Cast a column to string, since an all-null column may be untyped."""
    return F.col(name).cast("string").alias(name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(doc_id(), string("text"))


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns` plus the original row, packed into a struct to avoid name collisions."""
    return docs.select(*columns, F.struct("*").alias(ROW_COLUMN))


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training; true for a null id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 0, F.lit(True)
    )


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `excluded`."""
    ids = materialize(excluded.select("doc_id").dropna())
    return sparse_join(pack_rows(docs, doc_id()), ids, ["doc_id"], "left_anti").select(
        f"{ROW_COLUMN}.*"
    )


def deduplicate_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Deduplicate rows by non-null `doc_id`, keeping the row whose text sorts last.

    `ids` lists every row's `doc_id`, so duplicates can be found without shuffling the text.
    """
    duplicate_ids = (
        ids.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicates = join(
        pack_rows(docs, doc_id(), string("text")), duplicate_ids, "doc_id", "left_semi"
    )
    deduplicated = duplicates.groupBy("doc_id").agg(
        F.max_by(ROW_COLUMN, F.struct("text")).alias(ROW_COLUMN)
    )
    return exclude_ids(docs, duplicate_ids).union(
        deduplicated.select(f"{ROW_COLUMN}.*")
    )
