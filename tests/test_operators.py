"""Check operators against brute-force results, using groups that span many partitions."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.operators import sizes
from martkit.operators.components import connected_components
from martkit.operators.frames import literal_rows
from martkit.operators.geometric_median import geometric_medians
from martkit.operators.joins import join, key_filter, skew_safe_left_join
from martkit.operators.ordering import rank_all, top_per_group, value_runs
from martkit.operators.pairs import frequent_pairs
from martkit.operators.quantiles import exact_medians, exact_quantiles
from martkit.operators.spatial import neighbourhoods
from martkit.operators.spelling import most_frequent_within_one_edit
from martkit.session import using_settings
from martkit.sources.scratch import materialize
from tests.support import (
    assert_tables_equal,
    get_executed_plan,
    collect_by_key,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture
def draw():
    return random.Random(5)


def test_aqe_skew_join_applies_between_aggregations(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(60_000, numPartitions=8).select(
        key, F.xxhash64("id").alias("payload")
    )
    counts_df = skewed_df.groupBy("key").count()
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with using_settings(spark, small_partition_conf):
        baseline_df = skewed_df.join(counts_df, "key", "left")
        actual_df = join(skewed_df, counts_df, "key", "left")
        assert "skew=true" not in get_executed_plan(baseline_df.groupBy("key").max())
        assert "skew=true" in get_executed_plan(actual_df.groupBy("key").max())


def test_salted_join_matches_plain_join_with_duplicate_right_keys(spark):
    left_df = literal_rows(
        spark, enumerate(["hot", "hot", "cold", "lost", None]), "n int, key string"
    )
    right_rows = (
        [("hot", 1)] * 47
        + [("hot", n) for n in range(30)]
        + [("cold", 1)]
        + [(None, 2)] * 20
    )
    right_df = literal_rows(spark, right_rows, "key string, value int")
    salted_df = skew_safe_left_join(left_df, right_df, "key", rows_per_salt=10)
    assert "_salt" in get_executed_plan(salted_df)
    assert_tables_equal(salted_df, left_df.join(right_df, "key", "left"))


def test_broadcast_requires_measured_size_within_threshold(spark, monkeypatch):
    keys_df = materialize(spark.range(100))
    df = spark.range(1000)
    for threshold, should_broadcast in ((10_000, True), (1_000, False)):
        monkeypatch.setattr(sizes, "BROADCAST_BYTES", threshold)
        for actual_df in (
            skew_safe_left_join(df, keys_df, "id"),
            key_filter(keys_df, "id")(df),
        ):
            assert ("Broadcast" in get_executed_plan(actual_df)) == should_broadcast
        assert actual_df.count() == 100


def test_highly_compressed_duplicates_are_salted_and_not_broadcast(spark):
    duplicates_df = materialize(
        spark.range(20_000_000).select(F.lit("hot").alias("key"), F.lit(1))
    )
    left_df = literal_rows(spark, [("hot",), ("lost",)], "key string")
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        partition_counts_df = (
            skew_safe_left_join(left_df, duplicates_df, "key")
            .groupBy(F.spark_partition_id())
            .count()
        )
        plan = get_executed_plan(partition_counts_df)
        row_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(row_counts) == 20_000_001 and max(row_counts) < 4_000_000
    assert all(
        "SortMerge" in line
        for line in plan.splitlines()
        if re.search("Join.*_salt#", line)
    )


def test_rank_all(spark, draw):
    rows = [(row_id, draw.randrange(5)) for row_id in range(300)]
    ranked_df = rank_all(
        literal_rows(spark, rows, "id int, v int"), [F.desc("v"), "id"]
    )
    expected = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert collect_sorted_rows(ranked_df, "rank", "id") == [
        (n, row[0]) for n, row in enumerate(expected, 1)
    ]


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("group", F.col("id") % 2)
    top_df = top_per_group(df, ["group"], [F.desc("id")], 2)
    assert collect_sorted_rows(top_df, "id") == [(96,), (97,), (98,), (99,)]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_value_runs_span_partition_boundaries(spark, draw):
    series_by_key = {
        "hot": [
            v
            for _ in range(25)
            for v in [draw.choice(["a", "b", None])] * draw.choice([1, 40])
        ],
        "steady": [None] * 100,
        "single": ["a"],
    }
    rows = [
        (key, v, n // 3, n)
        for key, series in series_by_key.items()
        for n, v in enumerate(series)
    ]
    expected = []
    for key, series in series_by_key.items():
        runs = [
            (v, next(g)[0] // 3)
            for v, g in groupby(enumerate(series), lambda pair: pair[1])
        ]
        ends = [start for _, start in runs[1:]] + [None]
        expected += [
            (key, v, n + 1, start, ends[n]) for n, (v, start) in enumerate(runs)
        ]
    df = literal_rows(spark, rows, "key string, value string, time int, n int")
    assert Counter(
        collect_sorted_rows(value_runs(df, "key", "value", "time", "n"))
    ) == Counter(expected)


def test_quantiles_and_medians(spark, draw):
    groups = {
        "hot": [draw.gauss(0, 1) for _ in range(1000)],
        "ties": [1.0] * 200 + [2.0] * 200,
        "pair": [1.0, 4.0],
        "one": [7.0],
        None: [draw.random() for _ in range(77)],
    }
    rows = [(key, v, -v) for key, values in groups.items() for v in values]
    df = literal_rows(spark, rows, "key string, v double, w double")
    probabilities = {"low": 0.0, "mid": 0.5, "high": 0.9, "top": 1.0}
    quantiles = collect_by_key(
        exact_quantiles(df, ["key"], "v", probabilities, mean="mean"), "key"
    )
    medians = collect_by_key(
        exact_medians(df.dropna(), "key", ["v", "w"], small_group_rows=10), "key"
    )
    for key, values in groups.items():
        expected = [
            len(values),
            np.mean(values),
            *np.quantile(values, list(probabilities.values())),
        ]
        assert quantiles[key][1:] == pytest.approx(expected)
        if key:
            assert medians[key][1:] == (
                len(values),
                np.median(values),
                -np.median(values),
            )


def test_connected_components_on_chain_and_star_graphs(spark, draw):
    chain = draw.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(999, leaf) for leaf in range(500, 900)],
        (1000, 1000),
    ]
    actual = dict(
        connected_components(literal_rows(spark, edges, "a int, b int")).collect()
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 900), 999], 500
    )


@pytest.mark.parametrize("min_shared", [1, 3])
def test_frequent_pairs_with_many_large_groups(spark, draw, min_shared):
    groups = [
        draw.sample(range(40), draw.choice([1, 2, 4, 9, 9, 30])) for _ in range(30)
    ]
    members = [
        (group_id, item) for group_id, items in enumerate(groups) for item in items
    ]
    pair_counts = Counter(
        pair for items in groups for pair in combinations(sorted(items), 2)
    )
    actual_df = frequent_pairs(
        literal_rows(spark, members, "group int, item int"), min_shared, 4
    )
    assert collect_sorted_rows(actual_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= min_shared
    )


def test_frequent_pairs_counts_oversized_group_without_enumerating_its_pairs(spark):
    items_df = spark.range(100_000).toDF("item")
    pair_id = F.floor(F.col("item") / 2)
    members_df = items_df.withColumn(
        "group", F.explode(F.array(F.lit(-1), pair_id, pair_id + 10**6))
    )
    assert collect_sorted_rows(
        frequent_pairs(members_df, 3).groupBy("shared").count()
    ) == [(3, 50_000)]


def test_neighbourhoods_match_brute_force_worldwide(spark, draw):
    def sample_coordinates() -> tuple[float, float]:
        lat, lng, max_offset = draw.choice(
            [(-23, -46, 0.6), (0, 180, 0.5), (89.5, 0, 0.5), (0, 0, 80)]
        )
        lat_offset = draw.uniform(-max_offset, max_offset)
        lng_offset = draw.uniform(-max_offset, max_offset)
        return lat + lat_offset, (lng + lng_offset + 180) % 360 - 180

    def great_circle_km(*points) -> float:
        a, b = (
            (
                math.cos(lat) * math.cos(lng),
                math.cos(lat) * math.sin(lng),
                math.sin(lat),
            )
            for lat, lng in np.radians(points)
        )
        return 2 * 6371 * math.asin(math.dist(a, b) / 2)

    locations = [
        (f"m{draw.randrange(500):03}", *sample_coordinates()) for _ in range(600)
    ]
    locations.append(("a twin", *locations[0][1:]))
    origins = [(n, *sample_coordinates()) for n in range(120)] + [
        (-1, *locations[0][1:]),
        (-2, -80.0, 170.0),
    ]
    actual = neighbourhoods(
        literal_rows(spark, origins, "origin int, lat double, lng double"),
        literal_rows(spark, locations, "member string, lat double, lng double"),
        50,
    )
    actual = collect_by_key(actual, "origin")
    for origin, *origin_coords in origins:
        distances = [
            (great_circle_km(origin_coords, coords), member)
            for member, *coords in locations
        ]
        assert actual[origin].members_within == len(
            {m for d, m in distances if d <= 50}
        )
        assert actual[origin].nearest_member == min(distances)[1]
        assert actual[origin].nearest_km == pytest.approx(min(distances)[0])


def test_geometric_medians_edge_cases(spark, draw):
    point_sets = {
        "point": [(3.0, 4.0, 5)],
        "line": [(float(n), 2.0 * n, 1) for n in (0, 1, 2, 50)],
        "tug of war": [(0.0, 0.0, 1000), (30.0, 1.0, 999)],
        "cloud": [
            (draw.gauss(0, 1), draw.gauss(0, 3), draw.randint(1, 9))
            for _ in range(3000)
        ],
        "stray": [
            *[(draw.gauss(0, 1e-3), draw.gauss(0, 1e-3), 900) for _ in range(99)],
            (80, 170, 1),
        ],
    }
    rows = [(name, *point) for name, points in point_sets.items() for point in points]
    df = literal_rows(spark, rows, "key string, x double, y double, weight long")
    medians = collect_by_key(geometric_medians(df, "key"), "key")
    for name, points in point_sets.items():
        xy, weights = np.array(points)[:, :2], np.array(points)[:, 2]

        def mean_distance(center, xy=xy, weights=weights):
            return np.average(np.hypot(*(xy - center).T), weights=weights)

        estimate = xy.mean(axis=0)
        for _ in range(500):
            estimate = np.average(
                xy, axis=0, weights=weights / (np.hypot(*(xy - estimate).T) + 1e-12)
            )
        min_mean_distance = min(map(mean_distance, [estimate, *xy[:100]]))
        median = medians[name]
        assert median.mean_distance == pytest.approx(
            mean_distance((median.hub_x, median.hub_y))
        )
        assert median.mean_distance <= min_mean_distance * 1.0005 + 1e-6


def test_most_frequent_within_one_edit(spark, draw):
    def generate_edits(name: str) -> set[str]:
        splits = [
            (name[:n], name[n + skip :])
            for n in range(len(name) + 1)
            for skip in (0, 1)
        ]
        return {
            prefix + char + suffix
            for prefix, suffix in splits
            for char in ("", "a", "b", "🙂")
        }

    weights = defaultdict(dict)
    for _ in range(150):
        name = "".join(draw.choices("ab🙂", k=draw.randrange(6)))
        weights[draw.choice("xy")][name] = draw.randrange(4)
    rows = [
        (scope, n, w, n) for scope, names in weights.items() for n, w in names.items()
    ]
    df = literal_rows(
        spark, rows, "scope string, name string, weight int, target string"
    )
    expected = [
        (
            scope,
            name,
            min(
                generate_edits(name) & set(names),
                key=lambda candidate: (-names[candidate], candidate),
            ),
        )
        for scope, names in weights.items()
        for name in names
    ]
    actual_df = most_frequent_within_one_edit(df, "scope", "name", "weight", "target")
    assert collect_sorted_rows(actual_df) == sorted(expected)
