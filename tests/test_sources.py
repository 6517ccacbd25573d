"""Tests for table storage, control files and export readers."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from martkit.operators.frames import literal_rows
from martkit.sources import tables
from martkit.sources.exports import Export, scan_csv_inferred
from martkit.sources.files import Journal, Location
from martkit.sources.scratch import materialize, get_checkpoint_dir
from martkit.sources.tables import Warehouse
from tests.support import get_executed_plan, collect_sorted_rows, inject_commit_failure


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, tmp_path).table("silver", "things")


@pytest.fixture
def rows(spark):
    return lambda *values: literal_rows(spark, values, "key string, value int")


def test_failed_or_interrupted_write_leaves_table_unchanged(
    spark, table, rows, monkeypatch
):
    table.replace(rows(("a", 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(9).selectExpr("'b' AS key", "1 / (id - 8) AS value"))
    inject_commit_failure(monkeypatch, "things", 1)
    with pytest.raises(RuntimeError):
        table.replace(rows(("c", 3)))
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert len(table.unused_folders()) == 2


def test_reads_use_snapshot_isolation(table, rows):
    snapshot_df = table.replace(rows(("a", 1)))
    assert collect_sorted_rows(table.replace(rows())) == []
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]


def test_upserts_replace_all_rows_per_key_and_survive_compaction(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_PATCHES", 3)
    table.replace(rows(("a", 1), ("a", 1), ("b", 1), ("b", 1), (None, 1), ("gone", 1)))
    table.upsert(
        rows(("a", 2), (None, 2), ("c", 2), ("c", 2)),
        ["key"],
        removed=rows(("gone", 0)),
    )
    table.upsert(rows(("a", 3), ("gone", 3)), ["key"], removed=rows((None, 0)))
    expected = [("a", 3), ("b", 1), ("b", 1), ("c", 2), ("c", 2), ("gone", 3)]
    assert collect_sorted_rows(table.read()) == expected
    assert table.unused_folders() == []

    table.upsert(rows(), ["key"], properties={"batch": 7})
    assert collect_sorted_rows(table.read()) == expected
    assert table.properties() == {"batch": 7}
    assert len(table.unused_folders()) == 4


def test_append_preserves_partitioning(table, rows):
    table.append(rows(), partition_by=["key"])
    table.append(rows(("a", 1)))
    table.append(rows(("a", 1), ("b", 2)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 1), ("b", 2)]
    assert all("/key=" in path for path in table.read().inputFiles())


def test_journal_rejects_duplicate_sequence_number(spark, tmp_path):
    journal = Journal(Location(spark, str(tmp_path)))
    journal.append({"writer": "first"}, sequence=1)
    with pytest.raises(FileExistsError):
        journal.append({"writer": "second"}, sequence=1)
    assert journal.latest()["writer"] == "first"


def test_journal_returns_latest_entry(spark, tmp_path):
    journal = Journal(Location(spark, str(tmp_path)))
    assert journal.latest() is None
    for sequence in range(1, 20):
        journal.append({})
        assert journal.latest()["sequence"] == sequence


def test_stored_tables_can_be_queried_with_sql(spark, table, rows, tmp_path):
    table.replace(rows(("a", 1), ("b", 2)))
    Warehouse(spark, tmp_path).register_views()
    assert collect_sorted_rows(spark.sql("SELECT sum(value) FROM things")) == [(3,)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or get_checkpoint_dir(spark).path
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_export_reads_plain_csv(spark, tmp_path: Path):
    path = tmp_path / "raw_sellers.csv"
    path.write_text(
        'id,zip,city,state\ns1,01234,"two\nlines, ""quoted""",SP\ns2,00007\n'
    )
    assert collect_sorted_rows(Export(spark, tmp_path)["raw_sellers"]) == [
        ("s1", "01234", 'two\nlines, "quoted"', "SP"),
        ("s2", "00007", None, None),
    ]
    assert dict(scan_csv_inferred(spark, str(path)).dtypes)["zip"] == "int"


@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', 40000)",
        "sequence(1L, 5000L)",
        "array(named_struct('a.b', repeat('x', 40000)))",
    ],
)
def test_large_table_is_not_broadcast_despite_small_compressed_size(spark, value):
    def get_join_plan(row_count: int) -> str:
        materialized_df = materialize(
            spark.range(0, row_count, 1, 2).selectExpr("id", f"{value} AS `a.b`")
        )
        return get_executed_plan(
            spark.range(2_000_000).join(materialized_df, "id", "left").limit(1)
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "BroadcastHashJoin" not in get_join_plan(3000)
