"""Check scan and shuffle limits for the most expensive queries, planned as for large tables."""

import io
import re
from contextlib import redirect_stdout

import pytest

from martkit.models.catalog import ITEMS, Models
from martkit.operators import sizes
from martkit.plans.jobs import reconcile_layers
from martkit.quality.frequencies import frequencies

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def models(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(sizes, "BROADCAST_BYTES", 0)
    return Models.over(spark, awkward_dir)


def assert_plan_within_limits(df, scans: int, shuffles: int) -> None:
    with redirect_stdout(io.StringIO()) as plan_output:
        df.explain()
    node_counts = [
        len(re.findall(node, plan_output.getvalue()))
        for node in ("FileScan", "- Exchange")
    ]
    assert node_counts[0] <= scans and node_counts[1] <= shuffles, node_counts
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan_output.getvalue())


def test_profiling_scans_table_once(models):
    assert_plan_within_limits(
        frequencies("raw_reviews", models["raw_reviews"]), scans=1, shuffles=1
    )


def test_fct_orders_scans_each_source_once(models):
    assert_plan_within_limits(models["fct_orders"], scans=7, shuffles=14)


def test_dim_sellers_enriches_items_once(models):
    assert_plan_within_limits(
        models.computing_once(ITEMS)["dim_sellers"], scans=7, shuffles=16
    )


def test_reconciliation_computes_intermediate_models_once(spark, awkward_dir, models):
    assert_plan_within_limits(
        reconcile_layers(spark, awkward_dir), scans=25, shuffles=39
    )
