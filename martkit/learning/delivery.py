"""Predict delivery duration and the probability of late delivery at purchase time.

A shipment has two legs. Handling, up to carrier pickup, depends on the seller. Transit depends
on the distance and destination state. Both are fitted on a log scale, with seller and state
effects shrunk toward the mean when there is little history. An order's expected duration is the
largest sum of both legs across its shipments. This estimate is calibrated against the prediction
target, which also learns how much weight to give the primary shipment, the one containing the
order's first item.
"""

import sys
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.basics import is_true
from martkit.functions.geo import great_circle_km
from martkit.functions.times import calendar_days, day_of, elapsed_hours
from martkit.insights.geography import with_coordinates
from martkit.learning.linear import (
    Features,
    LinearModel,
    fit_least_squares,
    fit_log_odds,
)
from martkit.operators.joins import join, skew_safe_left_join
from martkit.sources.schemas import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SHIPPED,
)
from martkit.sources.scratch import materialize
from martkit.sources.tables import StoredTable

# Maps each leg to its grouping key and prior weight (a pseudo-count of average orders).
LEGS = {"handling": ("seller_id", 0.5), "transit": ("customer_state", 20)}
DEFAULT_PROMISED_DAYS = 15
LOCAL_KM = 1000


def build_shipments(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    locations: DataFrame,
) -> DataFrame:
    """Build one row per order and seller with the order's earliest timestamps and the route.

    `leads` flags the primary shipment, which contains the order's first item. The order's
    durations are attributed to that shipment during training.
    """

    def resolve_locations(df: DataFrame, entity: str) -> DataFrame:
        state = F.trim(f"{entity}_state").alias(f"{entity}_state")
        location = F.max(F.struct(f"{entity}_lat", f"{entity}_lng", state)).alias(
            "place"
        )
        deduplicated = (
            with_coordinates(df, entity, locations, "left")
            .groupBy(f"{entity}_id")
            .agg(location)
        )
        return deduplicated.select(f"{entity}_id", "place.*")

    order_cols = (
        "customer_id",
        PURCHASED_AT,
        SHIPPED,
        DELIVERED_AT,
        ESTIMATED_DELIVERY_AT,
    )
    item_sort_key = F.struct(
        F.col("order_item_id").isNull(), "order_item_id", "seller_id"
    )
    seller_items = items.where("seller_id IS NOT NULL")
    primary_sellers = seller_items.groupBy("order_id").agg(
        F.min_by("seller_id", item_sort_key).alias("leader")
    )
    order_sellers = seller_items.select("order_id", "seller_id").distinct()
    shipments = orders.groupBy("order_id").agg(
        *[F.min(name).alias(name) for name in order_cols]
    )
    shipments = skew_safe_left_join(
        shipments.join(primary_sellers, "order_id", "left"), order_sellers, "order_id"
    )
    shipments = join(
        shipments, resolve_locations(customers, "customer"), "customer_id", "left"
    )
    return join(
        shipments, resolve_locations(sellers, "seller"), "seller_id", "left"
    ).select(
        "order_id",
        *order_cols[1:],
        "seller_id",
        F.col("seller_id").eqNullSafe(F.col("leader")).alias("leads"),
        "customer_state",
        is_true(F.col("seller_state") == F.col("customer_state")).alias("same_state"),
        great_circle_km(
            "seller_lat", "seller_lng", "customer_lat", "customer_lng"
        ).alias("km"),
    )


def split_by_cutoff(
    shipments: DataFrame, cutoff: date | str
) -> tuple[DataFrame, DataFrame]:
    """Split shipments into those completed before `cutoff` and those purchased on or after it."""
    cutoff_date = F.lit(cutoff).cast("date")
    is_completed = (day_of(PURCHASED_AT) < cutoff_date) & (
        day_of(DELIVERED_AT) < cutoff_date
    )
    return shipments.where(is_completed), shipments.where(
        day_of(PURCHASED_AT) >= cutoff_date
    )


def actual_days() -> Column:
    return calendar_days(PURCHASED_AT, DELIVERED_AT)


def is_late() -> Column:
    return F.col(DELIVERED_AT) > F.col(ESTIMATED_DELIVERY_AT)


def _log_days(start_col: str, end_col: str) -> Column:
    """Return the log of elapsed days, or null if the duration is missing or non-positive."""
    return F.log(elapsed_hours(start_col, end_col) / 24)


def _log_promised_days() -> Column:
    log_days = F.coalesce(
        _log_days(PURCHASED_AT, ESTIMATED_DELIVERY_AT),
        F.log(F.lit(DEFAULT_PROMISED_DAYS)),
    )
    return F.greatest(log_days, F.lit(0.0))


def _route_features() -> Features:
    """Build route features, using the promised delivery time as a proxy for missing distances."""
    distance_km = F.coalesce("km", F.lit(0.0))
    is_missing = F.col("km").isNull().cast("double")
    return {
        "km": distance_km,
        "log_km": F.log1p(distance_km / LOCAL_KM),
        "same_state": F.col("same_state").cast("double"),
        "unknown_distance": is_missing,
        "unknown_distance_promise": is_missing * _log_promised_days(),
    }


def _target_features() -> Features:
    return {
        "log_expected_to_promised": F.log1p("expected_days") - _log_promised_days(),
        "log_leading_to_slowest": F.log1p("leading_days") - F.log1p("expected_days"),
        "log_promise": _log_promised_days(),
        "seller_novelty": 1 / (1 + F.col("leading_record")),
    }


@dataclass(frozen=True)
class PredictionTarget:
    """A prediction target's fit function, label expression and inverse link function."""

    fit: Callable[[DataFrame, Features, Column], LinearModel]
    label: Callable[[], Column]
    from_score: Callable[[Column], Column]


PREDICTION_TARGETS = {
    # The log-scale mean estimates the median, which minimises absolute error.
    "predicted_days": PredictionTarget(
        fit_least_squares,
        lambda: F.log1p(actual_days()),
        lambda score: F.least(
            F.expm1(F.greatest(score, F.lit(0))), F.lit(sys.float_info.max)
        ),
    ),
    "late_probability": PredictionTarget(
        fit_log_odds, is_late, lambda score: 1 / (1 + F.exp(-score))
    ),
}


@dataclass(frozen=True)
class DeliveryModel:
    """Fitted coefficients, plus residual sums and order counts per seller and state in `records`."""

    outcome: str
    handling: LinearModel
    transit: LinearModel
    calibration: LinearModel
    records: DataFrame

    @classmethod
    def train(
        cls, shipments: DataFrame, outcome: str, table: StoredTable
    ) -> "DeliveryModel":
        """Fit one of `PREDICTION_TARGETS` on completed shipments and save the model to `table`."""
        mean_log_handling = shipments.agg(
            F.avg(_log_days(PURCHASED_AT, SHIPPED))
        ).first()[0]
        handling = LinearModel(mean_log_handling or 0.0)
        transit = fit_least_squares(
            shipments, _route_features(), _log_days(SHIPPED, DELIVERED_AT)
        )
        residuals = {
            "handling_residual": _log_days(PURCHASED_AT, SHIPPED) - handling({}),
            "transit_residual": _log_days(SHIPPED, DELIVERED_AT)
            - transit(_route_features()),
        }
        shipments = shipments.withColumns(
            {name: F.when(F.col("leads"), expr) for name, expr in residuals.items()}
        )
        observations = [
            F.struct(
                F.lit(leg).alias("leg"),
                F.col(key).alias("key"),
                F.col(f"{leg}_residual").alias("r"),
            )
            for leg, (key, _) in LEGS.items()
        ]
        residual_stats = materialize(
            shipments.select(F.inline(F.array(*observations)))
            .dropna()
            .groupBy("leg", "key")
            .agg(F.sum("r").alias("residual_sum"), F.count("*").alias("orders"))
        )
        estimates = materialize(
            _with_expected_days(shipments, handling, transit, residual_stats)
        )
        target = PREDICTION_TARGETS[outcome]
        calibration = target.fit(estimates, _target_features(), target.label())
        submodels = {
            "handling": handling,
            "transit": transit,
            "calibration": calibration,
        }
        coefficients = {name: asdict(model) for name, model in submodels.items()}
        table.replace(
            residual_stats,
            properties={"outcome": outcome, "coefficients": coefficients},
        )
        return cls.load(table)

    @classmethod
    def load(cls, table: StoredTable) -> "DeliveryModel":
        residual_stats = table.read()
        properties = table.properties()
        submodels = {
            name: LinearModel(**params)
            for name, params in properties["coefficients"].items()
        }
        return cls(properties["outcome"], records=residual_stats, **submodels)

    def predict(self, shipments: DataFrame) -> DataFrame:
        """Return each order's slowest shipment and prediction, using only purchase-time features."""
        inputs = shipments.withColumns(
            {f"{leg}_residual": F.lit(None).cast("double") for leg in LEGS}
        )
        prediction = PREDICTION_TARGETS[self.outcome].from_score(
            self.calibration(_target_features())
        )
        estimates = _with_expected_days(
            inputs, self.handling, self.transit, self.records
        )
        return estimates.select(*shipments.columns, prediction.alias(self.outcome))


def _with_expected_days(
    shipments: DataFrame,
    handling: LinearModel,
    transit: LinearModel,
    residual_stats: DataFrame,
) -> DataFrame:
    """Sum the expected days of both legs and keep each order's slowest shipment.

    Seller and state effects are leave-one-out for training rows to avoid target leakage.
    """
    expected_days = F.lit(0.0)
    for (leg, (key, prior_weight)), model in zip(
        LEGS.items(), (handling, transit), strict=True
    ):
        row_residual = F.col(f"{leg}_residual")
        order_count = F.coalesce(
            F.col("orders") - row_residual.isNotNull().cast("int"), F.lit(0)
        )
        residual_sum = F.coalesce(
            F.col("residual_sum") - F.coalesce(row_residual, F.lit(0)), F.lit(0)
        )
        leg_stats = residual_stats.where(F.col("leg") == leg).withColumnRenamed(
            "key", key
        )
        shipments = (
            join(shipments, leg_stats, key, "left")
            .withColumns(
                {
                    f"{leg}_record": order_count,
                    f"{leg}_effect": residual_sum / (order_count + prior_weight),
                }
            )
            .drop("leg", "orders", "residual_sum")
        )
        expected_days += F.exp(model(_route_features()) + F.col(f"{leg}_effect"))
    slowest_shipment = F.max_by(
        F.struct("*"), F.struct("expected_days", "seller_id")
    ).alias("journey")
    by_order = shipments.withColumn("expected_days", expected_days).groupBy("order_id")
    return by_order.agg(
        slowest_shipment,
        F.max_by("expected_days", "leads").alias("leading_days"),
        F.max_by("handling_record", "leads").alias("leading_record"),
    ).select("journey.*", "leading_days", "leading_record")
