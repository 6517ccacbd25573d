"""Test a development build, and promote it to production only if its staging models pass."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.models.catalog import ITEMS, MODELS, REVIEWS, STAGING, get_model_table
from martkit.operators.frames import literal_rows, union_all
from martkit.operators.joins import join
from martkit.operators.sizes import broadcast_if_small
from martkit.plans.publishing import republish
from martkit.session import run_concurrently
from martkit.sources.exports import Tables
from martkit.sources.scratch import materialize
from martkit.sources.tables import Warehouse

log = logging.getLogger(__name__)

TOLERATED_PERCENT = 5
# Composite primary keys. All other models are keyed by their first column.
COMPOUND_KEYS = {
    "stg_order_items": ["order_id", "order_item_id"],
    ITEMS: ["order_id", "order_item_id"],
    "stg_payments": ["order_id", "payment_sequential"],
    REVIEWS: ["review_id", "order_id"],
}
PARENT_TABLES = {
    f"{entity}_id": f"stg_{entity}s"
    for entity in ("order", "customer", "product", "seller")
}


def validate_model_keys(
    models: Tables, tolerated_percent: int = TOLERATED_PERCENT
) -> DataFrame:
    """Count each model's rows with a null key, a duplicate key or an orphaned foreign key.

    A model has `passed` if no rows, or under `tolerated_percent` of them, fail these checks.
    Rows are joined to the orphaned keys, which are usually few, instead of full parent tables.
    """
    orphan_keys = {
        column: broadcast_if_small(materialize(_find_orphan_keys(models, column)))
        for column in PARENT_TABLES
    }

    def count_by_key(name: str, df: DataFrame) -> DataFrame:
        key_columns = COMPOUND_KEYS.get(name, df.columns[:1])
        is_orphan = F.lit(False)
        for column in [c for c in df.columns if PARENT_TABLES.get(c, name) != name]:
            df = join(df, orphan_keys[column], column, "left")
            is_orphan |= F.col(f"lacks_{column}").isNotNull()
        has_null = F.greatest(F.lit(False), *[F.col(c).isNull() for c in key_columns])
        key_counts = df.groupBy(key_columns).agg(
            F.lit(name).alias("table_name"),
            has_null.alias("has_null"),
            F.count("*").alias("rows"),
            F.count_if(is_orphan).alias("orphans"),
        )
        return key_counts.drop(*key_columns)

    row_count = F.col("rows")
    has_null = F.col("has_null")
    counts = (
        union_all(count_by_key(*model) for model in models.items())
        .groupBy("table_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(has_null, row_count)).alias("null_key_rows"),
            F.sum(F.when(~has_null & (row_count > 1), row_count)).alias(
                "repeated_key_rows"
            ),
            F.sum("orphans").alias("orphan_rows"),
            F.sum(
                F.when(has_null | (row_count > 1), row_count).otherwise(
                    F.col("orphans")
                )
            ).alias("failing_rows"),
        )
    )
    table_names = literal_rows(counts.sparkSession, zip(models), "table_name string")
    failing_rows = F.col("failing_rows")
    passed = (failing_rows == 0) | (
        100 * failing_rows < tolerated_percent * F.col("row_count")
    )
    return (
        table_names.join(counts, "table_name", "left")
        .fillna(0)
        .withColumn("passed", passed)
    )


def _find_orphan_keys(models: Tables, column: str) -> DataFrame:
    """Return the foreign key values that appear in any model but not in the parent table."""
    flag = f"lacks_{column}"
    keys = union_all(
        df.select(column, F.lit(name != PARENT_TABLES[column]).alias(flag))
        for name, df in models.items()
        if column in df.columns
    )
    return keys.dropna().groupBy(column).agg(F.bool_and(flag).alias(flag)).where(flag)


def release(development: Warehouse, production: Warehouse) -> DataFrame:
    """Test the 13 stored models, save the results, and return them with a `promoted` flag.

    Promotion first stages a copy of every table in production, invisible to readers. A single
    record then commits the release, and the tables are switched over. A run interrupted before
    the commit leaves production unchanged; `finish_promotion` completes one interrupted after it.
    """

    def stage_table(name: str) -> dict:
        return get_model_table(production, name).stage(dev_models[name])

    dev_models = {name: get_model_table(development, name).read() for name in MODELS}
    results = development.table("quality", "model_tests").replace(
        validate_model_keys(dev_models)
    )
    blocking_failures = results.where(
        F.col("table_name").isin(*STAGING) & ~F.col("passed")
    )
    failed = sorted(row.table_name for row in blocking_failures.collect())
    development.reports("model_tests").append(
        {"promoted": not failed, "blocked_by": failed}
    )
    if failed:
        log.warning("the release is held back by %s", failed)
    else:
        staged = run_concurrently(production.spark, stage_table, MODELS)
        production.reports("releases").append(
            {"tables": dict(zip(MODELS, staged, strict=True))}
        )
        finish_promotion(production)
    return results.withColumn("promoted", F.lit(not failed))


def finish_promotion(production: Warehouse) -> None:
    """Switch production to the staged tables of a committed but incomplete release."""
    releases = production.reports("releases")
    if tables := (releases.latest() or {}).get("tables"):
        for name, staged in tables.items():
            get_model_table(production, name).switch(staged)
        republish(production, tables)
        releases.append({"complete": True})
