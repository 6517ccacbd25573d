"""Audit timestamps recording when a row was loaded into silver and last updated in gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.sources.tables import Warehouse

LOADED_AT, UPDATED_AT = "loaded_at", "updated_at"
# Internal columns that incremental refreshes add to gold tables.
CHANGE_TRACKING_COLUMNS = (
    "changed_at",
    "change_id",
    "was_updated",
    "starting_measures",
)


def get_inherited_audit_columns(base_df: DataFrame) -> list[str]:
    """Return the audit columns a model inherits from its base table, if that table is persisted."""
    return [LOADED_AT] if LOADED_AT in base_df.columns else []


def add_audit_columns(df: DataFrame, layer: str) -> DataFrame:
    """Add `loaded_at` unless it is inherited, and set `updated_at` in the gold layer."""
    if LOADED_AT not in df.columns:
        df = df.withColumn(LOADED_AT, F.current_timestamp())
    return df.withColumn(UPDATED_AT, F.current_timestamp()) if layer == "gold" else df


def drop_audit_columns(df: DataFrame) -> DataFrame:
    """Drop the audit timestamps, leaving the business columns, which are stable across runs."""
    return df.drop(LOADED_AT, UPDATED_AT)


def overwrite_with_audit_columns(
    df: DataFrame, output_dir: str | None, layer: str, name: str
) -> DataFrame:
    """Overwrite a table with `df` plus audit columns, and return the stored business columns."""
    table = Warehouse(df.sparkSession, output_dir).table(layer, name)
    return drop_audit_columns(table.replace(add_audit_columns(df, layer)))
