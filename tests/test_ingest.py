"""Tests for landing, bronze tables and the daily refresh on synthetic valid and malformed files."""

import csv
import gzip
import io
import random
from datetime import date
from itertools import count
from pathlib import Path

import pytest

from martkit.ingest import jobs, streams
from martkit.ingest.acceptance import IncompleteDeliveryError, accept_delivery
from martkit.ingest.bronze import read_bronze, register_bronze, store_latest_loads
from martkit.ingest.delivery import delivered_files
from martkit.ingest.folders import load_folder
from martkit.ingest.raw_zone import RawZone
from martkit.inputs import Sources
from martkit.plans.build import BuildError
from martkit.plans.jobs import daily_refresh
from martkit.sources.schemas import SCHEMAS
from martkit.sources.tables import Warehouse
from tests.awkward import generate_edge_case_tables, format_csv_line
from tests.support import (
    get_executed_plan,
    sort_rows,
    collect_sorted_rows,
    inject_commit_failure,
    write_source_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "the warehouse")


@pytest.fixture
def zone(warehouse):
    return RawZone.of(warehouse)


@pytest.fixture
def files(spark, tmp_path):
    counter = count()

    def make_delivery(*rows):
        records = [
            dict(zip(SCHEMAS["csv_files"].names, row, strict=True)) for row in rows
        ]
        return delivered_files(
            spark, write_source_tables(tmp_path / str(next(counter)), csv_files=records)
        )

    return make_delivery


def write_loose_files(folder: Path, **contents: str) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in contents.items():
        (folder / f"{name}.csv").write_text(text)
    return folder


def test_landing_is_idempotent_and_stores_exact_copies_in_raw_zone(
    spark, awkward_dir, zone, tmp_path
):
    results = [
        collect_sorted_rows(zone.land(delivered_files(spark, awkward_dir)))
        for _ in range(2)
    ]
    assert results[0] == results[1]
    landed_paths = list(tmp_path.rglob("*.csv.gz"))
    assert all(path.is_relative_to(zone.location.path) for path in landed_paths)
    contents = [
        (int(path.name.rpartition("-")[0]), gzip.decompress(path.read_bytes()).decode())
        for path in landed_paths
    ]
    assert sorted(contents) == [
        (file["file_id"], file["content"])
        for file in generate_edge_case_tables(seed=1)["csv_files"]
        if file["load_date"] not in ("2025-02-30", "2025-1-1")
    ]


def test_reload_overwrites_only_its_date_partition(spark, warehouse, zone, files):
    zone.land(
        files(
            (1, "2025-01-01", "raw_sellers", "id\nold\n"),
            (2, "2025-01-02", "raw_sellers", "id\nwrong\n"),
            (3, "2025-01-02", "raw_sellers", "id\nstale\n"),
        )
    )
    zone.land(files((2, "2025-01-02", "raw_sellers", "id\nright,01234\n")))
    register_bronze(zone)
    assert collect_sorted_rows(spark.table("bronze_raw_sellers"), "seller_id") == [
        ("old",),
        ("right",),
    ]

    partition_df = spark.sql(
        "SELECT * FROM bronze_raw_sellers WHERE load_date = '2025-01-02'"
    )
    assert collect_sorted_rows(partition_df) == [
        (date(2025, 1, 2), "right", "01234", None, None)
    ]
    assert "PartitionFilters: [isnotnull(year" in get_executed_plan(partition_df)
    earlier_loads = store_latest_loads(warehouse, up_to=date(2025, 1, 1))
    assert collect_sorted_rows(earlier_loads["raw_sellers"], "seller_id") == [("old",)]


def test_full_reload_drops_omitted_tables_and_deduplicates_unchanged_files(zone, files):
    unchanged = (1, "2025-01-01", "raw_sellers", "id\nsame\n")
    bad, good = (
        (2, "2025-01-01", "raw_sellers", f"id\n{text}\n") for text in ("bad", "good")
    )
    zone.land(files(unchanged, bad, (3, "2025-01-01", "raw_orders", "id\nwithdrawn\n")))
    zone.land(files(unchanged, good), partial=True)
    assert read_bronze(zone, "raw_orders").count() == 1
    zone.land(files(unchanged, good))
    assert read_bronze(zone, "raw_orders").count() == 0
    assert collect_sorted_rows(read_bronze(zone, "raw_sellers"), "seller_id") == [
        ("good",),
        ("same",),
    ]

    partition_dir = Path(zone.location.path, "raw_sellers/year=2025/month=01/day=01")
    assert sorted(path.name[0] for path in partition_dir.iterdir()) == ["1", "2", "2"]
    superseded = [
        Path(path.removeprefix("file:"))
        for (path,) in collect_sorted_rows(zone.superseded_files())
    ]
    assert [gzip.decompress(p.read_bytes()) for p in superseded] == [
        b"id\nwithdrawn\n",
        b"id\nbad\n",
    ]


def test_bronze_matches_stdlib_csv_reader_on_valid_files(zone, files):
    rng = random.Random(3)

    def generate_csv(tokens: list[str]) -> str:
        rows = [
            [
                "".join(rng.choices(tokens, k=rng.randrange(4)))
                for _ in range(rng.randint(1, 5))
            ]
            for _ in range(rng.randrange(8))
        ]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        lines = [
            format_csv_line(row, quoting) + rng.choice(["\n", "\r\n", "\n\r\n\n"])
            for row in rows
        ]
        return (
            rng.choice(["", "", "\n", "\r\n"])
            + "".join(lines)
            + rng.choice(["", "end"])
        )

    base_tokens = ["a", " ", ",", '"', "\n", "\r\n", "\\", "🙂", "#", "\t"]
    texts = [
        generate_csv(base_tokens + ["\r"] * (n % 5 == 0) + ["\0"] * (n % 7 == 0))
        for n in range(300)
    ]
    texts.append("header\n" + format_csv_line(['a"\n' * 400_000, "end"]))
    zone.land(
        files(*[(n, "2025-01-01", "raw_sellers", text) for n, text in enumerate(texts)])
    )
    [load] = zone.loads()
    assert load.plain_files > 100 and load.irregular_files > 50
    expected = [
        tuple(field or None for field in (row + [""] * 4)[:4])
        for text in texts
        for row in [
            row for row in csv.reader(io.StringIO(text[:100_000], newline="")) if row
        ][1:]
    ]
    expected[-1] = ('a"\n' * 400_000, "end", None, None)
    assert collect_sorted_rows(
        read_bronze(zone, "raw_sellers").drop("load_date")
    ) == sort_rows(expected)


def test_format_detection_handles_crlf_split_across_blocks():
    assert streams.detect_csv_format([b'a,"b\r', b'\n"\r', b"\n"]) == streams.PLAIN
    assert streams.detect_csv_format([b'a,"b\r', b'"\n']) == streams.IRREGULAR


def test_folder_load_uses_exact_file_names_and_given_load_date(
    spark, warehouse, zone, tmp_path
):
    initial_dir = write_loose_files(
        tmp_path / "day 1", orders="id\no1\n", sellers="", order_changes="id\nc\n"
    )
    write_loose_files(initial_dir / "more", orders="id\no2\no3\n", Orders="id\nx\n")
    for invalid_date in ("2025-02-30", "20250101"):
        with pytest.raises(ValueError):
            load_folder(zone, initial_dir, invalid_date)
    assert not zone.location.exists()

    for load_date in ("2025-01-01", "2025-01-02"):
        load_folder(zone, initial_dir, load_date)
    corrected_dir = write_loose_files(tmp_path / "corrected", shops="id\ns1\n")
    mapping = {"shops.csv": "raw_sellers", "orders.csv": "raw_orders"}
    report = jobs.load_delivery_folder(
        spark, corrected_dir, warehouse.root.path, "2025-01-02", mapping
    )
    filtered_report = report.where("status != 'missing' OR day(load_date) = 2")
    assert [
        (load_date.day, *rest)
        for load_date, *rest in collect_sorted_rows(filtered_report)
    ] == [
        (1, "Orders.csv", None, "unmapped", 1, 0),
        (1, "order_changes.csv", None, "unmapped", 1, 0),
        (1, "orders.csv", "raw_orders", "landed", 2, 3),
        (1, "sellers.csv", "raw_sellers", "landed", 1, 0),
        (2, "orders.csv", "raw_orders", "missing", 0, 0),
        (2, "shops.csv", "raw_sellers", "landed", 1, 1),
    ]
    inventory = jobs.source_inventory(spark, initial_dir, load_date="2025-01-01")
    assert collect_sorted_rows(inventory.where("status = 'error'"), "table_name") == [
        ("raw_sellers",)
    ]


def test_rerun_reads_only_new_files(spark, warehouse, zone, tmp_path):
    def ingest(delivery) -> list:
        accept_delivery(delivery, warehouse)
        return collect_sorted_rows(zone.land(delivery), "table_name", "status")

    folder = write_loose_files(tmp_path / "in", orders="id\no1\n")
    ingest(delivered_files(spark, folder, "2025-01-01"))
    delivery = delivered_files(
        spark, write_loose_files(folder, sellers="id\ns1\n"), "2025-01-01"
    )
    (folder / "orders.csv").write_text(
        "a change that isn't seen, as the file is listed already"
    )
    assert ingest(delivery) == [("raw_orders", "uploaded"), ("raw_sellers", "uploaded")]
    assert (
        warehouse.reports("deliveries").latest()["loads"]["2025-01-01"]["total_rows"]
        == 2
    )
    assert collect_sorted_rows(read_bronze(zone, "raw_orders"), "order_id") == [("o1",)]


def test_storage_error_fails_only_affected_table(zone, files):
    (zone.location / "raw_orders").create_text("a file where the folder should be")
    delivery = files(
        (1, "2025-01-01", "raw_orders", "id\no\n"),
        (2, "2025-01-01", "raw_sellers", "id\ns\n"),
    )
    assert collect_sorted_rows(zone.land(delivery), "table_name", "status") == [
        ("raw_orders", "failed"),
        ("raw_sellers", "uploaded"),
    ]
    manifest = zone.manifests("2025-01-01").latest()
    assert (manifest["successful_uploads"], manifest["failed_uploads"]) == (1, 1)
    assert [
        read_bronze(zone, name).count() for name in ("raw_orders", "raw_sellers")
    ] == [0, 1]


def test_incomplete_delivery_is_recorded_before_rejection(warehouse, files):
    delivery = files(
        (1, "2025-01-01", "raw_orders", 'a,b\n"x\ny",2\n\n3,4'),
        (2, "2025-01-01", "raw_sellers", "a\n1,2\n"),
    )
    with pytest.raises(IncompleteDeliveryError, match="raw_payments"):
        accept_delivery(delivery, warehouse, require_complete=True)
    load = warehouse.reports("deliveries").latest()["loads"]["2025-01-01"]
    assert list(load["tables"]) == ["raw_orders"]
    assert (load["total_rows"], len(load["missing"])) == (2, 7)
    assert load["errors"] == {
        "raw_sellers": "file 2: a record has 2 fields, the header 1"
    }


def test_daily_refresh_from_csv_files_recovers_after_failure(
    spark, warehouse, tmp_path, monkeypatch
):
    (tmp_path / "orders.csv").write_text("header\no1,c1,delivered\no1,c1,delivered\n")
    (tmp_path / "order_items.csv").write_text("header\no1,1,p1,s1,,9.9,0.1\n")
    (tmp_path / "payments.csv").write_text("header\no1,1,boleto,1,10\n")

    def run_refresh():
        return daily_refresh(
            spark, tmp_path, warehouse.root.path, load_date="2025-01-01"
        )

    def get_stage_statuses() -> list[str]:
        return [
            s["status"]
            for s in warehouse.reports("refreshes").latest()["stages"].values()
        ]

    inject_commit_failure(monkeypatch, "int_orders_enhanced", 1)
    with pytest.raises(BuildError):
        run_refresh()
    assert get_stage_statuses() == ["ok", "ok", "ok", "ok", "failed", "skipped"]

    assert (
        collect_sorted_rows(
            run_refresh(), "order_id", "total_order_value", "payment_amount"
        )
        == [("o1", 10, 10)] * 2
    )
    assert get_stage_statuses() == ["ok"] * 6
    test_report = warehouse.reports("source_tests").latest()
    assert (test_report["passed"], test_report["total"]) == (38, 42)
    assert Sources(spark, warehouse.root.path)["raw_orders"].count() == 2
