"""Write the data quality report as JSON and Markdown, with one entry per table and column."""

import logging
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martkit.functions.exact import rounded_percent
from martkit.operators.frames import literal_rows, union_all
from martkit.quality import scoring
from martkit.quality.frequencies import (
    WHOLE_ROW_POSITION,
    frequencies,
    is_numeric_field,
    compute_column_statistics,
)
from martkit.session import run_concurrently
from martkit.sources.exports import Tables, is_read_error
from martkit.sources.scratch import materialize
from martkit.sources.tables import Warehouse

log = logging.getLogger(__name__)

COMMON_METRICS = ("non_null_count", "null_count", "null_pct", "distinct_count")
NUMERIC_METRICS = ("value_count", "mean", "median", "min_value", "max_value", "std")
STRING_METRICS = ("min_length", "max_length", "empty_strings")
COUNT_METRICS = (
    "non_null_count",
    "null_count",
    "distinct_count",
    "value_count",
    "empty_strings",
)


def write_quality_report(tables: Tables, warehouse: Warehouse) -> DataFrame:
    """Profile and score the tables, write the JSON and Markdown reports, and return the scores.

    Unreadable tables are skipped and listed in the reports. Raises RuntimeError if no table
    can be read.
    """
    frequencies_df, read_errors = _count_readable(warehouse.spark, tables)
    null_pct = rounded_percent(
        "null_count", F.col("null_count") + F.col("non_null_count")
    )
    stats_by_column = defaultdict(lambda: dict.fromkeys(COUNT_METRICS, 0))
    for row in (
        compute_column_statistics(frequencies_df)
        .withColumn("null_pct", null_pct)
        .fillna(0, COUNT_METRICS)
        .collect()
    ):
        stats_by_column[row.table_name, row.position] = row.asDict()

    schemas = {name: tables[name].schema for name in tables if name not in read_errors}
    table_counts = [
        _table_counts(name, schema, stats_by_column) for name, schema in schemas.items()
    ]
    table_stats_df = scoring.summarize_table_counts(
        [literal_rows(warehouse.spark, table_counts, scoring.TABLE_COUNTS_SCHEMA)]
    )
    scores_df = scoring.quality_scores(table_stats_df)
    profiles = {
        row.table_name: {**row.asDict(), "issues": []}
        for row in sorted(scores_df.collect())
    }
    for name, schema in schemas.items():
        profiles[name]["columns"] = {
            field.name: _column_profile(
                field, position, stats_by_column[name, position]
            )
            for position, field in enumerate(schema, 1)
        }
    for issue in (row.asDict() for row in scoring.issues(table_stats_df).collect()):
        profiles[issue.pop("table_name")]["issues"].append(issue)

    mean_score = next(iter(profiles.values()))["avg_quality_score"]
    summary = {"total_tables": len(profiles), "avg_quality_score": mean_score}
    journal = warehouse.reports("profiles")
    report = journal.append(
        {"summary": summary, "unreadable": read_errors, "profiles": profiles}
    )
    (journal.folder / f"{report['sequence']:010d}.md").create_text(as_markdown(report))
    return scores_df


def _count_readable(
    spark: SparkSession, tables: Tables
) -> tuple[DataFrame, dict[str, str]]:
    """Return value frequencies for the readable tables and error messages for the rest.

    Each table is scanned separately and in full, so a read error can be attributed to it.
    """
    read_errors = {}

    def try_compute_frequencies(name: str) -> DataFrame | None:
        try:
            return materialize(frequencies(name, tables[name]))
        except Exception as error:
            if not is_read_error(error):
                raise
            log.warning("table %s can't be read and is skipped: %s", name, error)
            read_errors[name] = str(error).strip().splitlines()[0]
            return None

    frequency_dfs = [
        df
        for df in run_concurrently(spark, try_compute_frequencies, tables)
        if df is not None
    ]
    if not frequency_dfs:
        raise RuntimeError(f"no table could be read: {read_errors}")
    return union_all(frequency_dfs), read_errors


def _table_counts(name: str, schema: StructType, stats_by_column: dict) -> tuple:
    row_stats = stats_by_column[name, WHOLE_ROW_POSITION]
    totals = (
        row_stats["non_null_count"],
        row_stats["distinct_count"],
        row_stats.get("total_length"),
    )
    null_counts = [
        stats_by_column[name, position]["null_count"]
        for position in range(1, len(schema) + 1)
    ]
    return name, schema.names, *totals, null_counts


def _column_profile(field: StructField, position: int, stats: dict) -> dict:
    metric_names = (
        COMMON_METRICS
        + NUMERIC_METRICS * is_numeric_field(field)
        + STRING_METRICS * (field.dataType == StringType())
    )
    metadata = {"position": position, "data_type": field.dataType.simpleString()}
    return metadata | {name: stats.get(name) for name in metric_names}


def _format_number(value: float | None, unit: str = "") -> str:
    return "n/a" if value is None else f"{value:,.2f}{unit}"


def as_markdown(report: dict) -> str:
    """Render a JSON report as Markdown."""
    summary = report["summary"]
    lines = [
        "# Source quality",
        "",
        f"{summary['total_tables']} tables were profiled at {report['written_at']}.",
        f"Their mean score is {_format_number(summary['avg_quality_score'])} out of 100.",
        *[
            f"\n`{name}` was skipped: {reason}"
            for name, reason in sorted(report["unreadable"].items())
        ],
    ]
    for name, profile in report["profiles"].items():
        lines += ["", f"## {name}", "", *_table_section(profile)]
    return "\n".join(lines) + "\n"


def _table_section(profile: dict) -> list[str]:
    lines = [
        f"Score {_format_number(profile['quality_score'])} ({profile['band']}).",
        f"{profile['row_count']:,} rows by {profile['column_count']} columns,"
        f" about {_format_number(profile['size_mb'], ' MB')}.",
        f"{profile['duplicate_rows']:,} repeated rows ({_format_number(profile['duplicate_pct'], '%')}).",
        "",
        "| column | type | filled | distinct values |",
        "| :-- | :-- | --: | --: |",
    ]
    for name, column in sorted(
        profile["columns"].items(), key=lambda item: item[1]["position"]
    ):
        non_null_pct = _format_number(
            100 - column["null_pct"] if profile["row_count"] else None, "%"
        )
        lines.append(
            f"| {name} | {column['data_type']} | {non_null_pct} | {column['distinct_count']:,} |"
        )
    issue_lines = [
        f"- {_format_number(issue['pct'], '%')} of "
        + (
            f"`{issue['column_name']}` is null"
            if issue["column_name"]
            else "the rows are repeats"
        )
        for issue in profile["issues"]
    ]
    return [*lines, "", *(issue_lines or ["No issues."])]
