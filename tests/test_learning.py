"""ML models: holdout accuracy on the sample tables, and known patterns in synthetic data."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from martkit.learning import demand, recommendations
from martkit.learning.segments import Segmentation
from martkit.operators.frames import literal_rows
from tests.support import collect_sorted_rows, source


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    has_label = labels.notna()
    ranks = scores[has_label].rank()
    positive = labels[has_label].astype(bool)
    return (ranks[positive].mean() - (positive.sum() + 1) / 2) / (~positive).sum()


@pytest.mark.parametrize("amounts", [[1.0], [1.0, 9.0], [1.0, 1.01, 1.02, 1.03, 9e6]])
def test_segmentation_assigns_distinct_points_to_separate_clusters(spark, amounts):
    rows = [(3, 1, amounts[0])] * 200 + [(3, 1, amount) for amount in amounts]
    rfm_df = literal_rows(
        spark, rows, "recency_days long, frequency long, monetary double"
    )
    assigned_df = Segmentation.train(rfm_df).assign(rfm_df).distinct()
    assert collect_sorted_rows(assigned_df, "cluster", "monetary") == list(
        enumerate(amounts)
    )


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PAGE", 4)
    rng = random.Random(4)
    categories = {f"p{n:02}": rng.choice(["a", "b", "c", None]) for n in range(40)}
    purchases = {
        f"u{n}": set(rng.choices(list(categories), range(1, 41), k=3))
        for n in range(60)
    }
    purchases |= {"has all": set(categories), "has most": set(list(categories)[4:])}
    history = [
        (customer, product)
        for customer, products in purchases.items()
        for product in products
    ]
    actual_df = recommendations.recommend(
        literal_rows(
            spark, history * 2, "customer_unique_id string, product_id string"
        ),
        literal_rows(
            spark, categories.items(), "product_id string, product_category_name string"
        ),
    )
    buyer_counts = Counter(product for _, product in history)
    category_counts = Counter(categories[product] for _, product in history)
    expected = []
    for customer, products in purchases.items():
        affinity = Counter(
            categories[product] for product in products if categories[product]
        )
        popularity_weight = recommendations.GLOBAL_POPULARITY_WEIGHT / len(history)
        scores = {
            p: n
            * (
                affinity[categories[p]] / category_counts[categories[p]]
                + popularity_weight
            )
            for p, n in buyer_counts.items()
        }
        top_products = sorted(
            (-score, p) for p, score in scores.items() if p not in products
        )[:10]
        expected += [
            (customer, rank, product)
            for rank, (_, product) in enumerate(top_products, 1)
        ]
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_forecast_follows_linear_trends_without_data_leakage(spark):
    cutoff = date(2024, 9, 2)
    series = {"rising": lambda t: 500 + 5 * t, "dying": lambda t: 10 - 10 * t}
    rows = [
        (category, cutoff + timedelta(weeks=t), trend(t))
        for category, trend in series.items()
        for t in range(-40, 0)
    ]
    rows += [
        ("rising", cutoff, 9999),
        ("unborn", cutoff, 7),
        ("new", cutoff - timedelta(7), 3),
    ]
    weekly_df = literal_rows(
        spark, rows, "product_category_name string, week_start date, units long"
    )
    result = (
        demand.forecast(weekly_df, cutoff, weeks=3).toPandas().sort_values("week_start")
    )
    forecasts = (
        result.groupby("product_category_name").forecast_units.agg(list).to_dict()
    )
    assert forecasts == {
        "rising": pytest.approx([500, 505, 510]),
        "dying": pytest.approx([10, 0, 0], abs=1e-6),
        "new": pytest.approx([3, 3, 3], abs=0.2),
    }
