"""Tests that the cube's partition size stays constant as the input grows."""

import re

from martkit.operators import cube
from tests.support import get_executed_plan, collect_sorted_rows


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(cube, "CELLS_PER_TASK", 200)
    num_tasks = spark.sparkContext.defaultParallelism + 3
    df = spark.range(100 * num_tasks).selectExpr("id", "id % 2 AS parity", "1 AS units")
    cube_df = cube.cube_with_distincts(df, ["parity"], ["units"], {"ids": "id"})
    assert re.search(
        rf"hashpartitioning\(_kind#\w+, _value#\w+, {num_tasks}\)",
        get_executed_plan(cube_df),
    )
    subtotals = [(0, parity, 50 * num_tasks, 50 * num_tasks) for parity in (0, 1)]
    assert collect_sorted_rows(cube_df) == [
        *subtotals,
        (1, None, 100 * num_tasks, 100 * num_tasks),
    ]
