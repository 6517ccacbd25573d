"""Tests for publishing, releasing, comparing and documenting full builds of synthetic data."""

from datetime import date, datetime

import pytest

from martkit.incremental.jobs import incremental_fct_orders
from martkit.insights.jobs import regional_performance
from martkit.models.catalog import LAYERS, MODELS, Models, get_model_table
from martkit.operators.frames import literal_rows
from martkit.plans import jobs
from martkit.plans.comparison import compare_builds
from martkit.plans.release import finish_promotion, validate_model_keys
from martkit.sources.tables import Warehouse
from tests.support import (
    collect_by_key,
    collect_sorted_rows,
    inject_commit_failure,
    write_source_tables,
)


def shop(export_dir, order_ids: list[str], **extra_tables) -> str:
    orders = [{"order_id": order_id, "customer_id": "c"} for order_id in order_ids]
    return write_source_tables(
        export_dir,
        raw_orders=orders,
        raw_customers=[{"customer_id": "c"}],
        **extra_tables
    )


def test_catalog_tables_reflect_rebuilds_and_incremental_loads_in_new_session(
    spark, tmp_path
):
    def read_order_ids(table_name: str = "shop_gold.fct_orders") -> list[str]:
        return [
            order_id
            for (order_id,) in collect_sorted_rows(
                spark.newSession().table(table_name), "order_id"
            )
        ]

    output_dir = tmp_path / "it's out"
    first_export = shop(tmp_path / "first", ["a", "b"])
    counts = collect_by_key(
        jobs.publish_warehouse(spark, first_export, output_dir, "shop"), "catalog_name"
    )
    assert len(counts) == 22
    assert counts["shop_bronze.raw_orders"][3:] == (2, 4)
    assert counts["shop_silver.stg_sellers"][3:] == (0, 0)
    jobs.publish_warehouse(spark, first_export, tmp_path / "elsewhere", "other")

    changes = [
        {
            "change_id": n,
            "changed_at": datetime(2025, 1, 1),
            "load_date": date(2025, 1, n + 1),
        }
        | {"order_id": order_id}
        for n, order_id in enumerate("cdd")
    ]
    second_export = shop(tmp_path / "second", ["c"], order_changes=changes)
    jobs.build_warehouse(spark, second_export, output_dir)
    assert read_order_ids() == read_order_ids("shop_silver.stg_orders") == ["c"]
    incremental_fct_orders(spark, second_export, output_dir, batches=2)
    assert (read_order_ids(), read_order_ids("other_gold.fct_orders")) == (
        ["c", "d"],
        ["a", "b"],
    )
    assert (
        sum(
            row.order_count for row in regional_performance(spark, output_dir).collect()
        )
        == 2
    )

    catalog = spark.newSession().catalog
    comments = {
        c.name: c.description for c in catalog.listColumns("shop_gold.fct_orders")
    }
    assert (
        "change_id" not in comments
        and comments["item_count"] == "The units in the order."
    )
    assert catalog.getTable("shop_gold.fct_orders").description.startswith(
        "The order fact"
    )


def test_key_validation_counts_invalid_rows_once_and_fails_at_five_percent(
    spark, tmp_path
):
    payment_keys = [
        ("0", None),
        ("0", None),
        ("0", 1),
        ("lost", 1),
        ("lost", 1),
        ("0 ", 1),
    ]
    payments = [
        {"order_id": o, "payment_sequential": n, "payment_value": 1.0}
        for o, n in payment_keys
    ]
    export_dir = shop(
        tmp_path,
        [*map(str, range(39)), "0"],
        raw_payments=payments,
        raw_sellers=[{"seller_id": str(n % 40)} for n in range(41)],
    )
    models = Models.over(spark, export_dir)
    violations = collect_by_key(
        validate_model_keys({n: models[n] for n in MODELS if "stg" in n}), "table_name"
    )
    assert violations["stg_payments"][1:] == (6, 2, 2, 3, 5, False)
    assert violations["stg_orders"][1:] == (40, 0, 2, 0, 2, False)
    assert violations["stg_sellers"][1:] == (41, 0, 2, 0, 2, True)
    assert violations["stg_reviews"][1:] == (0, 0, 0, 0, 0, True)


def test_interrupted_promotion_resumes_and_invalid_build_is_not_promoted(
    spark, tmp_path, monkeypatch
):
    production = Warehouse(spark, tmp_path / "prod")
    env_dirs = (tmp_path / "dev", tmp_path / "prod")
    inject_commit_failure(monkeypatch, "prod/gold/fct_orders", 1)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        jobs.release_warehouse(spark, shop(tmp_path / "good", ["a", "b"]), *env_dirs)

    release_df = jobs.release_warehouse(
        spark, shop(tmp_path / "bad", ["x", "x"]), *env_dirs
    )
    assert collect_sorted_rows(release_df, "promoted") == [(False,)] * 13
    finish_promotion(production)
    assert all(get_model_table(production, name).exists() for name in MODELS)
    for name in ("stg_orders", "fct_orders"):
        assert collect_sorted_rows(
            get_model_table(production, name).read(), "order_id"
        ) == [("a",), ("b",)]


def test_compare_builds_uses_distinct_values_per_key(spark):
    old_rows = [
        ("gone", 1.0, "x"),
        ("same", 0.0, None),
        ("mixed", 1.0, "x"),
        ("mixed", 2.0, "y"),
    ]
    new_rows = [
        ("new", 1.0, "x"),
        ("same", -1e-7, None),
        ("mixed", 1.0, "y"),
        ("mixed", 2.0, "x"),
    ] * 2
    old_rows += [("b", 1.0, None), ("a", 1.0, "x")]
    new_rows += [("b", 1.000001, ""), ("a", 1.0, "x"), ("a", 1.0, "X")]
    schema = "id string, amount double, label string"
    warehouse = Warehouse(spark)
    builds = [
        {
            "t": literal_rows(spark, rows, schema),
            "empty": literal_rows(spark, [], "id int, n int"),
        }
        for rows in (old_rows, new_rows)
    ]
    assert collect_sorted_rows(compare_builds(*builds, warehouse)) == [
        ("empty", "n", 0, 0, 0, 0, None),
        ("t", "amount", 1, 1, 4, 1, "b"),
        ("t", "label", 1, 1, 4, 2, "a"),
    ]
    key_diff_df, value_diff_df = (
        warehouse.table("comparison", name).read() for name in ("keys", "values")
    )
    assert collect_sorted_rows(key_diff_df, "key", "change") == [
        ("gone", "removed"),
        ("new", "added"),
    ]
    assert collect_sorted_rows(
        value_diff_df.where("column_name = 'label'"), "key", "build", "value"
    ) == [
        ("a", "new", "X"),
        ("b", "new", ""),
        ("b", "old", None),
    ]


def test_data_dictionary_has_distinct_table_and_column_descriptions(spark, tmp_path):
    entries = jobs.data_dictionary(
        spark, shop(tmp_path / "in", ["a", "a"]), tmp_path
    ).toPandas()
    assert (
        set(entries.table_name) == set(LAYERS)
        and entries.table_description.nunique() == 22
    )
    assert entries.column_description.str.len().gt(15).all()
    assert not entries.duplicated(["table_name", "column_description"]).any()
    indexed_entries = entries.set_index(["table_name", "column_name"])
    metadata_columns = [
        "layer",
        "position",
        "data_type",
        "tests",
        "built_from",
        "row_count",
    ]
    raw_entry, staging_entry = indexed_entries.loc[
        (["raw_orders", "stg_orders"], "order_id"), metadata_columns
    ].values.tolist()
    assert raw_entry == ["bronze", 1, "string", "not_null,unique", None, 2]
    assert staging_entry == ["silver", 1, "string", None, "raw_orders", 2]
    assert "## gold.dim_sellers" in next(tmp_path.rglob("*.md")).read_text()
