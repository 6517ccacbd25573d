"""Detect data drift in exports by comparing each delivered load with the previous one."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martkit.functions.exact import rounded_percent
from martkit.ingest.delivery import field_at, read_file_records, filter_valid_load_dates
from martkit.ingest.inspection import expected_column_names
from martkit.operators.joins import join
from martkit.sources.schemas import RAW_SCHEMAS
from martkit.sources.scratch import materialize

COLUMN_KEYS = ["table_name", "column_name"]
COLUMN_LOAD_KEYS = [*COLUMN_KEYS, "load_date"]


def load_drift(files: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Return row count, null percentage and drift per declared column and load after the first.

    `distance` is the total variation distance between consecutive loads, treating null as a value:
    the fraction of rows that would have to change for the distributions to match. Consecutive full
    exports share most rows, so a distance above `threshold` flags the column as `drifted`.
    A table with no records on a date has a row count of 0 and distance 1 from any non-empty load.
    """
    records = read_file_records(filter_valid_load_dates(files)).where(
        "record_number > 0"
    )
    value_counts = materialize(
        records.select(
            "*", F.posexplode(expected_column_names()).alias("position", "column_name")
        )
        .groupBy(*COLUMN_LOAD_KEYS, field_at(F.col("position")).alias("value"))
        .count()
    )
    # In both windows, each partition has at most one row per load date.
    load_window = Window.partitionBy(*COLUMN_KEYS).orderBy("load_date")
    value_window = Window.partitionBy("value", *COLUMN_KEYS).orderBy("load_date")
    nulls = F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0))
    lag_columns = ("load_date", "row_count", "null_pct")
    declared = [
        (table, name) for table, schema in RAW_SCHEMAS.items() for name in schema.names
    ]
    expected_loads = (
        filter_valid_load_dates(files)
        .select("load_date")
        .distinct()
        .select(
            "load_date",
            F.explode(F.lit([list(pair) for pair in declared])).alias("pair"),
        )
        .select(
            *[F.col("pair")[i].alias(name) for i, name in enumerate(COLUMN_KEYS)],
            "load_date",
        )
    )
    load_stats = value_counts.groupBy(*COLUMN_LOAD_KEYS).agg(
        F.sum("count").alias("row_count"),
        rounded_percent(nulls, F.sum("count")).alias("null_pct"),
    )
    loads = materialize(
        expected_loads.join(load_stats, COLUMN_LOAD_KEYS, "left")
        .fillna({"row_count": 0})
        .withColumns(
            {f"previous_{name}": F.lag(name).over(load_window) for name in lag_columns}
        )
    )
    in_previous_load = F.lag("load_date").over(value_window) == F.col(
        "previous_load_date"
    )
    proportions = (
        F.col("count") / F.col("row_count"),
        F.try_divide(F.lag("count").over(value_window), "previous_row_count"),
    )
    overlaps = (
        join(value_counts, loads, COLUMN_LOAD_KEYS)
        .withColumn(
            "overlap", F.when(in_previous_load, F.least(*proportions)).otherwise(0)
        )
        .groupBy(*COLUMN_LOAD_KEYS)
        .agg(F.sum("overlap").alias("overlap"))
    )
    overlap = F.coalesce("overlap", (F.col("previous_row_count") == 0).cast("double"))
    return (
        loads.where("previous_load_date IS NOT NULL")
        .join(overlaps, COLUMN_LOAD_KEYS, "left")
        .select(*loads.columns, F.round(1 - overlap, 9).alias("distance"))
        .withColumn("drifted", F.col("distance") > threshold)
    )
