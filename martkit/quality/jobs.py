"""Jobs that test and profile the nine source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.ingest.delivery import delivered_files
from martkit.inputs import Sources
from martkit.models.catalog import Models
from martkit.quality import (
    checks,
    consistency,
    discovery,
    drift,
    profiling,
    scoring,
    sketches,
)
from martkit.quality.report import write_quality_report
from martkit.quality.rules import ORDER_RULES, SOURCE_RELATIONSHIPS, SOURCE_RULES
from martkit.sources.tables import Warehouse

# Grouping and join keys used by the models where a single hot value can cause skew.
SKEW_PRONE_KEYS = {
    "raw_order_items": ("seller_id", "product_id"),
    "raw_customers": ("customer_unique_id",),
    "raw_geolocation": ("geolocation_zip_code_prefix",),
}


def check_sources(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the 42 source tests and save the results and pass count."""
    warehouse = Warehouse(spark, output_dir)
    return checks.run_tests(
        Sources(spark, source_dir), SOURCE_RULES, warehouse, "source_tests"
    )


def failing_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the duplicate keys and disallowed values that fail source tests."""
    return checks.failing_values(Sources(spark, source_dir), SOURCE_RULES)


def quarantine_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write order headers partitioned by outcome, and return invalid ones with their failed rules.

    Both partitions come from a single write, so together they always match exactly one input.
    """
    flagged = checks.with_failed_rules(
        Sources(spark, source_dir)["raw_orders"], ORDER_RULES
    )
    outcome = F.when(F.col("failed_rules") == "", "passed").otherwise("failed")
    table = Warehouse(spark, output_dir).table("quarantine", "orders")
    stored = table.replace(
        flagged.withColumn("outcome", outcome), partition_by=["outcome"]
    )
    return stored.where("outcome = 'failed'").drop("outcome")


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """List orphaned foreign keys, which the models' left joins would hide."""
    return checks.orphans(Sources(spark, source_dir), SOURCE_RELATIONSHIPS)


def check_order_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the order timestamps that are unparseable, out of sequence or missing after delivery."""
    return consistency.find_timeline_violations(
        Sources(spark, source_dir)["raw_orders"]
    )


def reconcile_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the orders that were unpaid, underpaid, overpaid or paid without having items."""
    models = Models.over(spark, source_dir)
    return consistency.find_payment_mismatches(
        models["stg_order_items"], models["stg_payments"]
    )


def repeated_key_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the revenue double-counted by each duplicate key, to help prioritize fixes."""
    models = Models.over(spark, source_dir)
    model_names = (
        "stg_order_items",
        "stg_orders",
        "stg_customers",
        "stg_products",
        "stg_sellers",
    )
    return consistency.measure_join_fanout(*[models[name] for name in model_names])


def profile_sources(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every source table and write the JSON and Markdown quality reports."""
    return write_quality_report(
        Sources(spark, source_dir), Warehouse(spark, output_dir)
    )


def quality_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """List columns with over 10% nulls and tables with over 5% duplicate rows."""
    counts = [
        scoring.table_counts(*table) for table in Sources(spark, source_dir).items()
    ]
    return scoring.issues(scoring.summarize_table_counts(counts))


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each source column's data type, completeness and exact distinct count."""
    return profiling.column_completeness(Sources(spark, source_dir))


def profile_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each numeric column's mean, exact median, range and standard deviation."""
    return profiling.numeric_statistics(Sources(spark, source_dir))


def profile_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each string column's length range and empty string count."""
    return profiling.text_statistics(Sources(spark, source_dir))


def profile_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each numeric column's outliers: values more than 1.5 * IQR outside the quartiles."""
    return profiling.outlier_counts(Sources(spark, source_dir))


def profile_histograms(
    spark: SparkSession, source_dir: str, bins: int = 20
) -> DataFrame:
    """Return an equal-width histogram for each numeric column."""
    return profiling.histograms(Sources(spark, source_dir), bins)


def profile_top_values(
    spark: SparkSession, source_dir: str, count: int = 10
) -> DataFrame:
    """Return each string column's most frequent values, to reveal placeholders and skew."""
    return profiling.top_values(Sources(spark, source_dir), count)


def profile_value_formats(
    spark: SparkSession, source_dir: str, count: int = 5
) -> DataFrame:
    """Return each string column's top formats, to reveal day-first dates and short zip codes."""
    return discovery.value_formats(Sources(spark, source_dir), count)


def profile_load_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each column's drift between consecutive delivered loads."""
    return drift.load_drift(delivered_files(spark, source_dir))


def discover_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer foreign keys from column values alone, as candidates for relationship tests."""
    return discovery.infer_foreign_keys(Sources(spark, source_dir))


def approx_profile_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each source column's distinct count without shuffling its values."""
    return sketches.distinct_estimates(Sources(spark, source_dir))


def approx_profile_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate five percentiles of each numeric column without sorting it."""
    return sketches.quantile_estimates(Sources(spark, source_dir))


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sellers, products, customers and zip prefixes with at least 1% of their table's rows."""
    sources = Sources(spark, source_dir)
    keys = {
        name: sources[name].select(*columns)
        for name, columns in SKEW_PRONE_KEYS.items()
    }
    return sketches.find_heavy_hitters(keys)
