"""Jobs that rebuild and verify the whole warehouse."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martkit.ingest.delivery import FILE_NAMES, parse_load_date, delivered_files
from martkit.inputs import Sources
from martkit.models.audit import drop_audit_columns
from martkit.models.catalog import INTERMEDIATE, MARTS, MODELS, Models, get_model_table
from martkit.plans.build import build_models, store_sources
from martkit.plans.comparison import compare_builds
from martkit.plans.dictionary import write_dictionary
from martkit.plans.publishing import publish_tables, published_counts
from martkit.plans.refresh import refresh
from martkit.plans.release import finish_promotion, release
from martkit.plans.totals import reconcile_totals, control_totals
from martkit.sources.tables import Warehouse


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    select: Collection[str] | str | None = None,
    literal_status: bool = False,
) -> DataFrame:
    """Rebuild the nine silver and four gold tables and return control totals for the written data.

    `select` limits the build to specific models or layers, as a list or a comma-separated string.
    """
    warehouse = Warehouse(spark, output_dir)
    select = select.split(",") if isinstance(select, str) else select
    built_models = build_models(
        Sources(spark, source_dir), warehouse, select, literal_status
    )
    return control_totals(
        {name: get_model_table(warehouse, name).read() for name in built_models}
    )


def daily_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    load_date: date | str | None = None,
    mapping: Mapping[str, str] = FILE_NAMES,
) -> DataFrame:
    """Ingest the delivered CSV files, refresh all layers, and return the orders fact table."""
    warehouse = Warehouse(spark, output_dir)
    load_date = None if load_date is None else parse_load_date(load_date)
    refresh(
        delivered_files(spark, source_dir, load_date, mapping), warehouse, load_date
    )
    return drop_audit_columns(get_model_table(warehouse, "fct_orders").read())


def reconcile_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the models by reconciling row counts and amounts between staging and gold."""
    models = Models.over(spark, source_dir).computing_once(*INTERMEDIATE)
    return reconcile_totals(control_totals({name: models[name] for name in MODELS}))


def publish_warehouse(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    target: str = "dev",
) -> DataFrame:
    """Build all three layers, publish `<target>_<layer>.<table>` views, and return their counts."""
    warehouse = Warehouse(spark, output_dir)
    build_models(store_sources(Sources(spark, source_dir), warehouse), warehouse)
    publish_tables(warehouse, target)
    return published_counts(spark, target)


def release_warehouse(
    spark: SparkSession,
    source_dir: str,
    development_dir: str | None = None,
    production_dir: str | None = None,
) -> DataFrame:
    """Build and test the models in development, and promote them if all staging tests pass."""
    development = Warehouse(spark, development_dir)
    production = Warehouse(spark, production_dir)
    if development.root.qualified() == production.root.qualified():
        raise ValueError("development and production must be different folders")
    finish_promotion(production)
    build_models(Sources(spark, source_dir), development)
    return release(development, production)


def compare_warehouses(
    spark: SparkSession,
    source_dir: str,
    new_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Report which keys and columns of the gold tables differ between two builds.

    Without `new_dir`, the persisted tables are compared with a fresh build from their own sources.
    """
    old_models = Models.over(spark, source_dir)
    new_models = (
        Models.over(spark, new_dir) if new_dir else Models(Sources(spark, source_dir))
    )
    builds = [
        models.computing_once(*INTERMEDIATE, *MARTS)
        for models in (old_models, new_models)
    ]
    old_marts, new_marts = ({name: build[name] for name in MARTS} for build in builds)
    return compare_builds(old_marts, new_marts, Warehouse(spark, output_dir))


def data_dictionary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all three layers and list each column's description, type, tests and lineage."""
    warehouse = Warehouse(spark, output_dir)
    build_models(store_sources(Sources(spark, source_dir), warehouse), warehouse)
    return write_dictionary(warehouse)
