"""Tests for analytics and data cleaning jobs on small, hand-computed cases."""

from datetime import date, datetime

import pytest

from martkit.cleaning import jobs as cleaning
from martkit.insights import jobs
from martkit.quality import jobs as quality
from tests.support import collect_by_key, collect_sorted_rows, write_source_tables


def order(
    order_id: str, purchased: str, delivered: str = "", promised: str = "", **overrides
) -> dict:
    """Build an order record from MM-dd dates in 2024."""
    return {
        "order_id": order_id,
        "order_purchase_timestamp": f"2024-{purchased} 12:00:00",
        "order_delivered_customer_date": f"2024-{delivered} 12:00:00",
        "order_estimated_delivery_date": f"2024-{promised} 00:00:00",
        **overrides,
    }


def item(order_id: str, product_id: str = "p", price: float = 1) -> dict:
    return {
        "order_id": order_id,
        "product_id": product_id,
        "seller_id": "s",
        "price": price,
    }


def test_order_with_two_dates_is_counted_once_per_rolling_window(spark, tmp_path):
    dates = [
        ("twice", "03-01"),
        ("twice", "03-10"),
        ("b", "03-30"),
        ("c", "03-31"),
        ("d", "04-09"),
    ]
    source_dir = write_source_tables(
        tmp_path,
        raw_orders=[order(*entry) for entry in dates],
        raw_order_items=[item(order_id) for order_id in ("twice", "b", "c", "d")],
    )
    scorecard = jobs.seller_rolling_scorecard(spark, source_dir)
    metrics = collect_sorted_rows(
        scorecard, "purchase_date", "items_sold", "order_count"
    )
    assert [row[1:] for row in metrics] == [(1, 1), (2, 1), (3, 2), (3, 3), (3, 3)]


def test_backlog_includes_purchase_date_and_excludes_delivery_date(spark, tmp_path):
    orders = [
        order("late", "03-01", delivered="03-04", promised="03-02"),
        order("lost", "03-03"),
        order("same day", "03-05", delivered="03-05"),
        order("canceled", "03-09", order_status="canceled"),
    ]
    backlog = jobs.open_order_backlog(
        spark, write_source_tables(tmp_path, raw_orders=orders)
    )
    daily_counts = [(1, 0), (1, 0), (2, 1), (1, 0), (1, 0)]
    assert collect_sorted_rows(backlog) == [
        (None, date(2024, 3, n), *pair) for n, pair in enumerate(daily_counts, 1)
    ]


def test_revenue_classes_at_exact_thresholds(spark, tmp_path):
    prices = {"first": 80, "second": 15, "third": 5, "refunded": -1}
    source_dir = write_source_tables(
        tmp_path, raw_order_items=[item("o", *entry) for entry in prices.items()]
    )
    classes = jobs.product_revenue_classes(spark, source_dir)
    assert collect_sorted_rows(
        classes, "rank", "cumulative_share", "revenue_class"
    ) == [
        (1, 0.8, "A"),
        (2, 0.95, "B"),
        (3, 1.0, "C"),
    ]


def test_installments_sum_to_payment_value(spark, tmp_path):
    payment = {"order_id": "o", "payment_installments": 3, "payment_value": 100}
    source_dir = write_source_tables(
        tmp_path, raw_orders=[order("o", "11-30")] * 2, raw_payments=[payment]
    )
    assert collect_sorted_rows(jobs.installment_cash_flow(spark, source_dir)) == [
        (date(2024, 11, 1), None, 100, 33.34, 0, 66.66),
        (date(2024, 12, 1), None, 0, 33.33, 0, 33.33),
        (date(2025, 1, 1), None, 0, 33.33, 0, 0),
    ]


def test_hub_is_placed_at_majority_location_despite_outliers(spark, tmp_path):
    points = [("big", -23), ("big", -23), ("big", 48), ("big", -999), ("small", -20)]
    source_dir = write_source_tables(
        tmp_path,
        raw_geolocation=[
            {
                "geolocation_zip_code_prefix": prefix,
                "geolocation_lat": lat,
                "geolocation_lng": -46,
            }
            for prefix, lat in points
        ],
        raw_customers=[
            {
                "customer_id": "c",
                "customer_state": "sp",
                "customer_zip_code_prefix": prefix,
            }
            for prefix in ("big", "big", "small", "unknown")
        ],
    )
    [hub] = jobs.place_regional_hubs(spark, source_dir).collect()
    assert hub[:2] == ("SP", 3)
    assert hub[2:] == pytest.approx((-23, -46, 1), abs=1e-4)


def test_identities_are_linked_by_accounts_and_reviews_but_not_by_orders_alone(
    spark, tmp_path
):
    customers = ["1a", "1b", "2c", "3d", "4e", "5f", "6g"]
    orders = ["w1", "x2", "y3", "y4", "z5", "z6"]
    reviews = [("w", "r"), ("x", "r"), ("y", "s"), ("z", None)]
    source_dir = write_source_tables(
        tmp_path,
        raw_customers=[
            {"customer_id": c, "customer_unique_id": uid} for c, uid in customers
        ],
        raw_orders=[{"order_id": o, "customer_id": c} for o, c in orders],
        raw_reviews=[{"order_id": o, "review_id": review} for o, review in reviews],
    )
    identities = collect_sorted_rows(
        cleaning.link_customer_identities(spark, source_dir)
    )
    assert " ".join(f"{uid}{identity}{size}" for uid, identity, size in identities) == (
        "aa3 ba3 ca3 dd2 ed2 ff1 gg1"
    )


def test_city_corrections_are_not_transitive(spark, tmp_path):
    cities = ["são paulo"] * 3 + ["SAO  PAULO", "sao paolo", "sao paolo", "san paolo"]
    sellers = [{"seller_city": city, "seller_state": "SP"} for city in cities]
    city_mapping = cleaning.standardize_city_names(
        spark, write_source_tables(tmp_path, raw_sellers=sellers)
    )
    assert dict(collect_sorted_rows(city_mapping, "city", "standard_city")) == {
        "são paulo": "são paulo",
        "SAO  PAULO": "são paulo",
        "sao paolo": "são paulo",
        "san paolo": "sao paolo",
    }


def test_transitions_skip_versions_with_unchanged_status(spark, tmp_path):
    changes = [
        {
            "change_id": hour,
            "changed_at": datetime(2025, 1, 1, hour),
            "load_date": date(2025, 1, 2),
            "order_id": "o",
            "order_status": status,
        }
        for hour, status in ((1, "created"), (2, "CREATED"), (4, "shipped"))
    ]
    transitions = jobs.order_status_transitions(
        spark, write_source_tables(tmp_path, order_changes=changes)
    )
    assert collect_sorted_rows(transitions) == [("CREATED", "SHIPPED", 1, 3, 3, 3)]


def test_swapped_columns_are_detected_as_drift(spark, tmp_path):
    # Synthetic loads; the second swaps the city and state columns.
    loads = ["h\ns1,01,rio,RJ\ns2,02,rio,RJ\n", "h\ns1,01,RJ,rio\ns2,03,RJ,rio\n"]
    files = [
        {
            "file_id": n,
            "load_date": f"2025-01-0{n}",
            "table_name": "raw_sellers",
            "content": text,
        }
        for n, text in enumerate(loads, 1)
    ]
    drift = quality.profile_load_drift(
        spark, write_source_tables(tmp_path, csv_files=files)
    )
    assert set(collect_sorted_rows(drift.where("drifted"), "table_name")) == {
        ("raw_sellers",)
    }
    seller_drift = collect_by_key(
        drift.where("table_name = 'raw_sellers'"), "column_name"
    )
    assert {name: row.distance for name, row in seller_drift.items()} == {
        "seller_id": 0,
        "seller_zip_code_prefix": 0.5,
        "seller_city": 1,
        "seller_state": 1,
    }
