"""Forecast weekly category demand with exponentially weighted, partially pooled linear trends."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions.times import week_of
from martkit.insights.sales import CATEGORY
from martkit.operators.joins import join
from martkit.sources.schemas import PURCHASED_AT
from martkit.sources.scratch import materialize

HALF_LIFE_WEEKS = 13
# A category uses the pooled growth rate unless its slope deviates by this many standard errors.
TREND_SHRINKAGE = 4
MIN_WEEKS_FOR_TREND = 8


def aggregate_weekly_units(
    raw_order_items: DataFrame, orders: DataFrame, categories: DataFrame
) -> DataFrame:
    """Count units per category and `week_start`, using each order's earliest purchase timestamp."""
    order_weeks = (
        orders.groupBy("order_id")
        .agg(week_of(F.min(PURCHASED_AT)).alias("week_start"))
        .dropna()
    )
    items = join(
        join(raw_order_items, categories, "product_id"), order_weeks, "order_id"
    )
    return items.groupBy(CATEGORY, "week_start").agg(F.count("*").alias("units"))


def forecast(
    weekly_units: DataFrame, start_date: date | str, weeks: int = 8
) -> DataFrame:
    """Forecast `weeks` weeks starting with the week of `start_date`, using only earlier weeks.

    Each forecast row includes `actual_units`, which is 0 for weeks with no data.
    """
    start_week = week_of(F.lit(start_date))
    weekly_units = materialize(
        weekly_units.withColumn(
            "t", (F.datediff("week_start", start_week) / 7).cast("int")
        )
    )
    trends = materialize(_fit_trends(weekly_units.where("t < 0")))
    has_min_history = F.col("weeks") >= MIN_WEEKS_FOR_TREND
    growth_rate = (
        trends.where(has_min_history)
        .agg(F.try_divide(F.sum("slope"), F.sum("level")))
        .scalar()
    )
    pooled_slope = F.coalesce(growth_rate, F.lit(0.0)) * F.col("level")
    deviation = F.col("slope") - F.col("common_slope")
    shrinkage = F.try_divide(TREND_SHRINKAGE**2 * F.col("slope_variance"), deviation**2)
    category_weight = F.when(
        has_min_history & (shrinkage < 1), 1 - shrinkage
    ).otherwise(0)
    slope = F.col("common_slope") + category_weight * deviation
    prediction = F.col("level") + slope * (F.col("t") - F.col("centre"))
    return (
        trends.withColumn("common_slope", pooled_slope)
        .withColumn("t", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))))
        .join(weekly_units, [CATEGORY, "t"], "left")
        .select(
            CATEGORY,
            F.date_add(start_week, F.col("t") * 7).alias("week_start"),
            F.greatest(prediction, F.lit(0.0)).alias("forecast_units"),
            F.coalesce("units", F.lit(0)).alias("actual_units"),
        )
    )


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit a weighted least-squares trend per category from its first sale, zero-filling gaps."""
    week_spine = history.groupBy(CATEGORY).agg(
        F.sequence(F.min("t"), F.lit(-1)).alias("t")
    )
    series = week_spine.withColumn("t", F.explode("t")).join(
        history, [CATEGORY, "t"], "left"
    )
    t = F.col("t").cast("double")
    units = F.coalesce("units", F.lit(0)).cast("double")
    weight = F.pow(2, t / HALF_LIFE_WEEKS)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def weighted_cov(a: Column, b: Column) -> Column:
        return weighted_mean(a * b) - weighted_mean(a) * weighted_mean(b)

    slope = F.try_divide(weighted_cov(t, units), weighted_cov(t, t))
    residual_variance = F.abs(
        weighted_cov(units, units) - slope * weighted_cov(t, units)
    )
    slope_variance = F.try_divide(
        residual_variance * weighted_mean(weight) / F.sum(weight), weighted_cov(t, t)
    )
    return series.groupBy(CATEGORY).agg(
        F.count("*").alias("weeks"),
        weighted_mean(t).alias("centre"),
        weighted_mean(units).alias("level"),
        F.coalesce(slope, F.lit(0.0)).alias("slope"),
        slope_variance.alias("slope_variance"),
    )
