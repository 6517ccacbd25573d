"""Register the bronze, silver and gold tables as views in the Spark catalog.

A target has one namespace per layer, as in `prod_gold.fct_orders`. Each table is exposed as a
permanent view over its data directories. The view is repointed atomically, so readers see either
the old or the new data. Views last as long as the session's catalog: indefinitely with a
metastore, and otherwise for the lifetime of the application, across all of its sessions.
"""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.functions.basics import quoted
from martkit.models.audit import CHANGE_TRACKING_COLUMNS, drop_audit_columns
from martkit.models.catalog import LAYERS
from martkit.operators.frames import literal_rows, union_all
from martkit.sources.descriptions import TABLE_DESCRIPTIONS
from martkit.sources.tables import Warehouse

LISTING_SCHEMA = "layer string, table_name string, catalog_name string"


def catalog_name(target: str, table_name: str) -> str:
    if not re.fullmatch("[a-z][a-z0-9_]*", target):
        raise ValueError(
            f"a target's name has lower-case letters, digits and _, not {target!r}"
        )
    return f"{target}_{LAYERS[table_name]}.{table_name}"


def publish_tables(warehouse: Warehouse, target: str) -> None:
    """Name the warehouse's tables under a target. Later builds and refreshes keep them current.

    Nothing is copied, so this is also how a new application without a metastore gets the names.
    """
    _update_catalog_views(warehouse, [target], LAYERS)
    warehouse.reports("publications").append(
        {"targets": sorted({*_get_published_targets(warehouse), target})}
    )


def republish(warehouse: Warehouse, table_names: Iterable[str]) -> None:
    """Move the names of tables that have just changed, in every target that the warehouse has."""
    _update_catalog_views(warehouse, _get_published_targets(warehouse), table_names)


def published_counts(spark: SparkSession, target: str) -> DataFrame:
    """Read each of a target's tables through the catalog and count its rows and non-null values."""
    table_entries = [
        (layer, name, catalog_name(target, name)) for name, layer in LAYERS.items()
    ]

    def count_non_nulls_per_row(view_name: str) -> DataFrame:
        df = drop_audit_columns(spark.table(view_name))
        count_expr = " + ".join(
            f"int({quoted(column)} IS NOT NULL)" for column in df.columns
        )
        return df.select(
            F.lit(view_name).alias("catalog_name"), F.expr(count_expr).alias("values")
        )

    counts_df = (
        union_all(count_non_nulls_per_row(view_name) for *_, view_name in table_entries)
        .groupBy("catalog_name")
        .agg(F.count("*").alias("row_count"), F.sum("values").alias("value_count"))
    )
    tables_df = literal_rows(spark, table_entries, LISTING_SCHEMA)
    summary_df = tables_df.join(counts_df, "catalog_name", "left").fillna(0)
    return summary_df.select(*tables_df.columns, "row_count", "value_count")


def _get_published_targets(warehouse: Warehouse) -> list[str]:
    return (warehouse.reports("publications").latest() or {}).get("targets", [])


def _update_catalog_views(
    warehouse: Warehouse, targets: list[str], table_names: Iterable[str]
) -> None:
    spark = warehouse.spark
    for name, view in [
        (name, catalog_name(target, name)) for name in table_names for target in targets
    ]:
        table = warehouse.table(LAYERS[name], name)
        if not table.exists():
            continue
        query = table.as_sql(without=CHANGE_TRACKING_COLUMNS)
        if spark.catalog.tableExists(view):
            spark.sql(f"ALTER VIEW {view} AS {query}")
        else:
            location = _text((warehouse.root / "catalog" / LAYERS[name]).qualified())
            spark.sql(
                f"CREATE NAMESPACE IF NOT EXISTS {view.partition('.')[0]} LOCATION {location}"
            )
            spark.sql(
                f"CREATE VIEW {view} COMMENT {_text(TABLE_DESCRIPTIONS[name])} AS {query}"
            )


def _text(value: str) -> str:
    """Quote and escape a value as a SQL string literal."""
    return "'" + re.sub(r"(['\\])", r"\\\1", value) + "'"
