"""Change data capture from successive full snapshots, for sources that have no change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions.classifiers import first_matching_label
from martkit.operators.joins import join
from martkit.operators.ordering import consecutive_dates
from martkit.sources.scratch import materialize


def diff_loads(records: DataFrame, key: str) -> DataFrame:
    """Return the keys 'added', 'removed' or 'changed' in each `load_date` since the previous one.

    A key is 'changed' when its set of distinct records differs. All loads are compared at once,
    record by record, which avoids collecting each key's records into an array.
    """
    records = materialize(records.where(F.col(key).isNotNull()))
    date_pairs = consecutive_dates(records, "load_date").toDF("earlier", "later")
    exploded_pairs = date_pairs.withColumn(
        "load_date", F.explode(F.array("earlier", "later"))
    )
    in_earlier = F.col("in_earlier")
    in_later = F.col("in_later")
    change_type = first_matching_label(
        [
            (~F.bool_or(in_earlier), "added"),
            (~F.bool_or(in_later), "removed"),
            (F.bool_or(in_earlier != in_later), "changed"),
        ]
    )
    return (
        join(records, exploded_pairs, "load_date")
        .groupBy(*date_pairs.columns, *records.drop("load_date").columns)
        .agg(
            *[
                F.bool_or(F.col("load_date") == F.col(c)).alias(f"in_{c}")
                for c in date_pairs.columns
            ]
        )
        .groupBy("later", "earlier", key)
        .agg(change_type.alias("change"))
        .where("change IS NOT NULL")
        .toDF("load_date", "previous_load_date", key, "change")
    )
