"""Check quality scores and reports against hand-calculated values, and sketch error bounds."""

from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row

from martkit.insights.jobs import approx_buyers_rollup
from martkit.operators.frames import literal_rows
from martkit.quality import checks, jobs, profiling, scoring, sketches
from martkit.quality.report import write_quality_report
from martkit.quality.rules import SOURCE_RELATIONSHIPS, not_null
from martkit.sources.exports import Export
from martkit.sources.schemas import RAW_SCHEMAS, TEXT
from martkit.sources.tables import Warehouse
from tests.support import (
    assert_tables_equal,
    run_reference_sql,
    collect_by_key,
    collect_sorted_rows,
    write_source_tables,
)


def compute_table_shapes(spark, rows, schema="n int, text string"):
    return scoring.summarize_table_counts(
        [scoring.table_counts("t", literal_rows(spark, rows, schema))]
    )


def test_quality_score(spark):
    score = scoring.quality_scores(
        compute_table_shapes(spark, [(1, "a"), (1, "a"), (2, None), (3, "b")])
    ).first()
    assert (score.duplicate_pct, score.avg_null_pct, score.quality_score) == (
        25,
        12.5,
        37.5,
    )


def test_issues_are_reported_only_above_thresholds(spark):
    rows_at_threshold = [
        (0, "a"),
        (1, None),
        (2, None),
        *[(n, "a") for n in range(3, 19)],
        (0, "a"),
    ]
    assert (
        collect_sorted_rows(
            scoring.issues(compute_table_shapes(spark, rows_at_threshold))
        )
        == []
    )
    assert collect_sorted_rows(
        scoring.issues(compute_table_shapes(spark, [*rows_at_threshold, (1, None)]))
    ) == [
        ("t", "duplicates", None, 9.52),
        ("t", "null_values", "text", 14.29),
    ]


def test_profiling_handles_special_column_names_and_values(spark):
    rows = [
        (True, date(2025, 1, 1), 0.0),
        (False, None, -0.0),
        (True, None, float("nan")),
    ]
    tables = {
        "t": literal_rows(spark, rows, "`is.set` boolean, `the day` date, zero double")
    }
    completeness_df = profiling.column_completeness(tables)
    assert collect_sorted_rows(
        completeness_df, "column_name", "null_count", "distinct_count"
    ) == [
        ("is.set", 0, 2),
        ("the day", 2, 1),
        ("zero", 1, 1),
    ]
    assert (
        collect_by_key(profiling.numeric_statistics(tables), "column_name")[
            "is.set"
        ].median
        == 1
    )
    assert collect_sorted_rows(profiling.text_statistics(tables)) == []


def test_report_lists_and_skips_unreadable_table(spark, tmp_path):
    export_dir = write_source_tables(
        tmp_path / "in", raw_payments=[{"payment_value": v} for v in (1, 2, 3, 4)]
    )
    Path(export_dir, "raw_orders.parquet").write_text("made-up damage, not Parquet")
    assert jobs.profile_sources(spark, export_dir, tmp_path / "out").count() == 8

    report = Warehouse(spark, tmp_path / "out").reports("profiles").latest()
    assert list(report["unreadable"]) == ["raw_orders"]
    assert report["summary"] == {"total_tables": 8, "avg_quality_score": 0}
    column_stats = report["profiles"]["raw_payments"]["columns"]["payment_value"]
    assert (column_stats["median"], column_stats["std"]) == (
        2.5,
        pytest.approx(1.291, abs=1e-3),
    )
    markdown = next((tmp_path / "out").rglob("*.md")).read_text()
    assert "| payment_value | double | 100.00% | 4 |" in markdown
    assert "- 100.00% of `order_id` is null" in markdown

    with pytest.raises(RuntimeError, match="no table could be read"):
        jobs.profile_sources(spark, tmp_path / "nowhere")


def test_unreadable_table_fails_only_its_own_rules(spark, tmp_path):
    export_dir = write_source_tables(
        tmp_path / "in", raw_products=[{"product_id": p} for p in "aaab"] + [{}] * 2
    )
    Path(export_dir, "raw_orders.parquet").write_text("made-up damage, not Parquet")
    failed_df = jobs.check_sources(spark, export_dir, tmp_path / "out").where(
        "NOT passed"
    )
    assert collect_sorted_rows(failed_df, "table_name", "failures") == [
        *[("raw_orders", None)] * 6,
        ("raw_products", 1),
        ("raw_products", 2),
    ]
    report = Warehouse(spark, tmp_path / "out").reports("source_tests").latest()
    assert (report["passed"], list(report["unreadable"])) == (34, ["raw_orders"])


def test_non_read_errors_propagate(spark):
    tables = {
        "sound": spark.range(3),
        "failing": spark.range(3).selectExpr("1 / id AS id"),
    }
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_quality_report(tables, Warehouse(spark))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        checks.run_tests(tables, not_null("failing", "id"), Warehouse(spark), "tests")


def test_report_matches_standalone_profiles(spark, awkward_dir):
    tables = Export(spark, awkward_dir)
    warehouse = Warehouse(spark)
    write_quality_report(tables, warehouse)
    report_rows = [
        {"table_name": table, "column_name": name, **column_stats}
        for table, profile in warehouse.reports("profiles").latest()["profiles"].items()
        for name, column_stats in profile["columns"].items()
    ]
    for profiler_name in (
        "column_completeness",
        "numeric_statistics",
        "text_statistics",
    ):
        expected_df = getattr(profiling, profiler_name)(tables)
        columns = expected_df.columns
        rows = [
            [row[name] for name in columns]
            for row in report_rows
            if set(columns) <= set(row)
        ]
        assert_tables_equal(literal_rows(spark, rows, expected_df.schema), expected_df)


def test_discovered_relationships_match_declared_relationships(spark, sample_dir):
    discovered_df = jobs.discover_relationships(spark, sample_dir)
    declared = sorted((fk.child, fk.column, fk.parent) for fk in SOURCE_RELATIONSHIPS)
    assert (
        collect_sorted_rows(
            discovered_df, "child_table", "child_column", "parent_table"
        )
        == declared
    )


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    ids_df = spark.range(300_000, numPartitions=7)
    kind_expr = "CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN '' ELSE string(id) END"
    tables = {"t": ids_df.selectExpr("id", f"{kind_expr} AS kind")}

    [heavy_hitter] = sketches.find_heavy_hitters(tables).collect()
    assert (heavy_hitter.value, heavy_hitter.total_rows) == ("one percent", 300_000)
    assert heavy_hitter.approx_rows == pytest.approx(3000, abs=750)
    for row in sketches.distinct_estimates(tables).collect():
        exact = {"id": 300_000, "kind": 295_802}[row.column_name]
        assert row.approx_distinct == pytest.approx(exact, rel=0.05)
    for row in sketches.quantile_estimates(tables).collect():
        assert row.approx_value == pytest.approx(3000 * row.percentile, abs=300)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_estimates_against_pandas(spark, request, tables):
    export_dir = request.getfixturevalue(tables)

    def read_non_null_values(row) -> pd.Series:
        return pd.read_parquet(f"{export_dir}/{row.table_name}.parquet")[
            row.column_name
        ].dropna()

    def is_close(estimate: int, exact: int) -> bool:
        return abs(estimate - exact) <= max(2, 0.05 * exact)

    fields = [
        (table, field) for table, schema in RAW_SCHEMAS.items() for field in schema
    ]
    distinct_counts = jobs.approx_profile_distinct(spark, export_dir).collect()
    assert sorted(row[:2] for row in distinct_counts) == sorted(
        (t, field.name) for t, field in fields
    )
    for row in distinct_counts:
        assert row.non_null_count == len(read_non_null_values(row))
        assert is_close(row.approx_distinct, read_non_null_values(row).nunique())

    quantiles = jobs.approx_profile_quantiles(spark, export_dir).collect()
    expected_quantile_counts = {
        (table, field.name): 5 for table, field in fields if field.dataType != TEXT
    }
    assert Counter(row[:2] for row in quantiles) == expected_quantile_counts
    for row in quantiles:
        column = read_non_null_values(row)
        probability = row.percentile / 100
        assert (
            np.sum(column < row.approx_value) <= (probability + 0.001) * len(column) + 1
        )
        assert (
            np.sum(column <= row.approx_value)
            >= (probability - 0.001) * len(column) - 1
        )

    hot_keys = jobs.approx_hot_keys(spark, export_dir).toPandas()
    assert len(hot_keys)
    for table, columns in jobs.SKEW_PRONE_KEYS.items():
        for column in columns:
            frequencies = read_non_null_values(
                Row(table_name=table, column_name=column)
            ).value_counts(normalize=True)
            reported_keys = set(hot_keys[hot_keys.column_name == column].value)
            assert set(frequencies[frequencies >= 0.01].index) <= reported_keys
            assert reported_keys <= set(frequencies[frequencies >= 0.005].index)

    orders, customers = (
        run_reference_sql(export_dir, name).to_pandas()
        for name in ("stg_orders", "stg_customers")
    )
    columns = ["order_purchase_timestamp", "customer_state", "customer_unique_id"]
    buyers = {
        (period, rollup_state, customer)
        for purchased_at, state, customer in orders.merge(customers)[columns]
        .dropna()
        .values
        for period in (f"{purchased_at:%Y-%m}", f"{purchased_at:%Y}", "all")
        for rollup_state in (state, None)
    }
    exact_counts = Counter(buyer[:2] for buyer in buyers)
    estimates = {
        row[:2]: row.approx_buyers
        for row in approx_buyers_rollup(spark, export_dir).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        is_close(estimates[group_key], count)
        for group_key, count in exact_counts.items()
    )
