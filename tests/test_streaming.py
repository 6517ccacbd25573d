"""Streaming results match batch results across shuffled input, micro-batches, and restarts."""

import random
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from martkit.sources.tables import Warehouse
from martkit.streaming import jobs
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_source_file,
    assert_tables_equal,
    run_reference_sql,
    collect_sorted_rows,
    inject_commit_failure,
    write_source_tables,
)

TABLES = generate_edge_case_tables(seed=1)


def split_table_rows(table_name: str, num_chunks: int) -> list[list[dict]]:
    rows = random.Random(2).sample(TABLES[table_name], len(TABLES[table_name]))
    return [rows[start::num_chunks] for start in range(num_chunks)]


@pytest.mark.parametrize(
    ("name", "source", "stopped_after"),
    [
        ("stream_order_state", "order_changes", "order_states"),
        ("stream_daily_status_counts", "order_changes", "late_changes"),
        ("stream_daily_status_counts", "order_changes", "daily_status_counts"),
        ("stream_quality_monitor", "order_changes", "order_tests"),
        ("stream_overdue_orders", "order_changes", "open_orders"),
        ("stream_seller_sales", "raw_order_items", "seller_sales"),
    ],
)
def test_batch_replay_after_post_commit_failure_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch, name, source, stopped_after
):
    job = getattr(jobs, name)
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    first_batch, second_batch, third_batch = split_table_rows(source, 3)
    add_source_file(input_dir, source, first_batch)
    add_source_file(input_dir, source, second_batch)
    inject_commit_failure(monkeypatch, stopped_after, 2, after=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, input_dir, output_dir, files_per_batch=1)
    add_source_file(input_dir, source, third_batch)
    result = job(spark, input_dir, output_dir, files_per_batch=1)
    assert_tables_equal(result, run_reference_sql(awkward_dir, name))
    if name == "stream_daily_status_counts":
        late_changes_df = (
            Warehouse(spark, output_dir).table("live", "late_changes").read()
        )
        assert late_changes_df.count() == sum(
            row.late_count for row in result.collect()
        )


def test_overdue_alert_is_raised_as_event_time_advances_and_cleared_by_late_change(
    spark, tmp_path
):
    def apply_change_and_get_alerts(
        change_id: int, day: int, order_id: str | None, status: str
    ) -> list:
        change = {
            "change_id": change_id,
            "changed_at": datetime(2025, 1, day),
            "load_date": date(2025, 2, change_id),
            "order_id": order_id,
            "order_status": status,
            "order_estimated_delivery_date": "2025-01-10 00:00:00",
        }
        add_source_file(tmp_path / "in", "order_changes", [change])
        alerts_df = jobs.stream_overdue_orders(spark, tmp_path / "in", tmp_path / "out")
        return collect_sorted_rows(alerts_df, "order_id", "overdue_hours")

    assert apply_change_and_get_alerts(1, 2, "quiet", "shipped") == []
    assert apply_change_and_get_alerts(2, 11, None, "created") == [("quiet", 24)]
    assert apply_change_and_get_alerts(3, 12, None, "created") == [("quiet", 48)]
    latest_write_dir = max(
        (tmp_path / "out" / "live" / "overdue_alerts").glob("_write=*")
    )
    assert spark.read.parquet(str(latest_write_dir)).isEmpty()
    assert apply_change_and_get_alerts(4, 9, "quiet", "Delivered") == []


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "order_changes.parquet").mkdir()
    assert collect_sorted_rows(jobs.stream_daily_status_counts(spark, tmp_path)) == []


def test_delivery_review_join_is_unaffected_by_arrival_order_or_restart(
    spark, awkward_dir, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    for orders, reviews in zip(
        split_table_rows("raw_orders", 3),
        split_table_rows("raw_reviews", 3),
        strict=True,
    ):
        add_source_file(input_dir, "raw_orders", orders)
        add_source_file(input_dir, "raw_reviews", reviews)
    inject_commit_failure(monkeypatch, "bad_delivery_reviews", 2, after=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        jobs.stream_delivery_reviews(spark, input_dir, output_dir, files_per_batch=1)
    result = jobs.stream_delivery_reviews(
        spark, input_dir, output_dir, files_per_batch=1
    )
    expected = run_reference_sql(awkward_dir, "stream_delivery_reviews")
    assert len(expected)
    assert_tables_equal(result, expected)


def test_each_source_file_is_ingested_exactly_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    partial_input_dir = write_source_tables(
        tmp_path / "some", csv_files=TABLES["csv_files"][::2]
    )
    inject_commit_failure(monkeypatch, "arrived_order_items", 1, after=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        jobs.stream_file_ingest(spark, partial_input_dir, output_dir, files_per_batch=2)
    result = jobs.stream_file_ingest(spark, awkward_dir, output_dir, files_per_batch=3)
    assert_tables_equal(result, run_reference_sql(awkward_dir, "stream_file_ingest"))

    # Two synthetic malformed files: one empty, one with an unclosed quote.
    malformed_files = [
        {
            "file_id": file_id,
            "load_date": "2025-01-03",
            "table_name": "raw_order_items",
            "content": content,
        }
        for file_id, content in ((901, ""), (902, 'header\n"cut off'))
    ]
    rerun_result = jobs.stream_file_ingest(
        spark,
        write_source_tables(tmp_path / "bad", csv_files=malformed_files),
        output_dir,
    )
    assert_tables_equal(rerun_result, result)
    skipped_files_df = (
        Warehouse(spark, output_dir).table("quality", "skipped_item_files").read()
    )
    reasons = collect_sorted_rows(
        skipped_files_df.where("file_id > 900"), "file_id", "reason"
    )
    assert reasons == [(901, "empty"), (902, "unbalanced_quotes")]
