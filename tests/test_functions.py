"""Tests for column functions against hand-computed expected values."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from martkit.functions import classifiers, commerce, exact, geo, numbers, times
from martkit.operators.frames import literal_rows
from martkit.sources.schemas import INTEGER, NUMBER
from tests.awkward import INVALID_TIMESTAMPS


@pytest.fixture
def apply(spark):
    """Evaluate a column function over rows of arguments with the given types."""

    def evaluate(function, types: str, rows: list) -> list:
        schema = ", ".join(f"c{n} {dtype}" for n, dtype in enumerate(types.split()))
        df = literal_rows(
            spark, [r if isinstance(r, tuple) else (r,) for r in rows], schema
        )
        return [row[0] for row in df.select(function(*df.columns)).collect()]

    return evaluate


def test_parse_time_accepts_only_valid_timestamps_in_expected_format(apply):
    assert apply(times.parse_time, "string", INVALID_TIMESTAMPS) == [None] * len(
        INVALID_TIMESTAMPS
    )
    assert apply(times.parse_time, "string", ["2024-02-29 23:59:59"]) == [
        datetime(2024, 2, 29, 23, 59, 59)
    ]


def test_calendar_days_use_dates_and_elapsed_days_use_duration(apply):
    start = datetime(2024, 9, 7, 0, 45)
    end = datetime(2024, 9, 8, 0, 30)
    pairs = [(start, end), (end, start), (start, None)]
    types = "timestamp_ntz timestamp_ntz"
    assert apply(times.calendar_days, types, pairs) == [1, -1, None]
    assert apply(times.elapsed_days, types, pairs) == [0, 0, None]
    assert apply(times.elapsed_hours, types, pairs) == [23.75, -23.75, None]


def test_to_utc_with_fixed_offset_or_named_time_zone(apply):
    dst_timestamps = [datetime(2018, 1, 15, 12)]
    assert apply(times.to_utc, "timestamp_ntz", dst_timestamps) == [
        datetime(2018, 1, 15, 15)
    ]
    named_zone_utc = apply(
        lambda t: times.to_utc(t, "America/Sao_Paulo"), "timestamp_ntz", dst_timestamps
    )
    assert named_zone_utc == [datetime(2018, 1, 15, 14)]


def test_rounded_ratio_rounds_half_away_from_zero(apply):
    pairs = [(total, count) for total in range(-60, 61) for count in (3, 8, 40, 200)]
    expected = [
        float((Decimal(t) / c).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for t, c in pairs
    ]
    assert apply(exact.rounded_ratio, "long long", pairs) == expected
    assert apply(exact.rounded_ratio, "long long", [(1, 0), (None, 3)]) == [None, None]


def test_money_sums_are_exact_to_the_cent(apply):
    assert apply(exact.sum_money, "double", [0.1] * 10 + [None, float("nan")]) == [1.0]
    items = [(0.1, 0.2), (10.0, None), (None, 2.0), (10.0, -1.0)]
    assert apply(commerce.total_item_cost, "double double", items) == [0.3, 10, None, 9]
    assert apply(commerce.has_invalid_values, "double double", items) == [
        False,
        False,
        False,
        True,
    ]


def test_volume_does_not_overflow_on_large_dimensions(apply):
    dimensions = [(10, 20, 30), (10, None, 30), (10**9, 10**9, 10**9)]
    assert apply(commerce.volume_liters, "long long long", dimensions) == [
        6.0,
        None,
        1e24,
    ]


@pytest.mark.parametrize(
    ("name", "limits", "labels"),
    [
        ("customer_segment", [1000, 500], "High Value,Medium Value,Low Value"),
        (
            "sales_category",
            [100, 50, 10],
            "Best Seller,Popular,Moderate Sales,Low Sales",
        ),
        (
            "order_rating_category",
            [4.5, 4, 3, 2, 1],
            "Excellent,Very Good,Good,Fair,Poor,No Rating",
        ),
        (
            "seller_tier",
            [50000, 20000, 5000],
            "Top Tier,High Volume,Medium Volume,Emerging",
        ),
        ("delivery_performance", [95, 85, 70], "Excellent,Good,Fair,Needs Improvement"),
        ("quality_band", [90, 70], "green,yellow,red"),
    ],
)
def test_classifiers_at_and_just_below_each_threshold(apply, name, limits, labels):
    labels = labels.split(",")
    values = [*limits, *[limit - 0.01 for limit in limits], None]
    expected = [*labels[:-1], *labels[1:], labels[-1]]
    assert apply(getattr(classifiers, name), "double", values) == expected


def test_category_mappings(apply):
    assert apply(classifiers.region, "string", ["SP", "TO", "sp", None]) == [
        "Southeast",
        "North",
        "Unknown",
        "Unknown",
    ]
    terms = apply(
        classifiers.payment_term_category, "long", [0, 1, 2, 3, 4, 6, 7, None]
    )
    assert "".join(term[0] for term in terms) == "LISSMMLL"
    assert apply(classifiers.sentiment, "long", [0, 2, 6]) == [
        "Unknown",
        "Negative",
        "Unknown",
    ]


def test_great_circle_distances(apply):
    coordinates = [
        (1.5, 2.5, 1.5, 2.5),
        (0.0, 179.5, 0.0, -179.5),
        (9.0, 0.0, -9.0, 180.0),
    ]
    distances = apply(
        geo.great_circle_km, "double " * 4, [*coordinates, (None, 0.0, 0.0, 0.0)]
    )
    assert distances == [0, pytest.approx(111.1949), pytest.approx(20015.087), None]


def test_numeric_parsing_is_strict(apply):
    texts = ["+5", "007", "1.5", "1e3", " 7", "12,50", "NaN", "1d", "9" * 20]
    integers = apply(lambda t: numbers.parse_as_type(t, INTEGER), "string", texts)
    assert integers == [5, 7] + [None] * 7
    floats = apply(lambda t: numbers.parse_as_type(t, NUMBER), "string", texts)
    assert floats == [5, 7, 1.5, 1000, None, None, None, None, 1e20]
