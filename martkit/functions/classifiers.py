"""Rule-based classifiers for regions, tiers, rating categories and other warehouse labels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from martkit.functions.basics import ColumnLike, as_column


def first_matching_label(
    cases: Sequence[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none matches."""
    label = F.when(*cases[0])
    for case in cases[1:]:
        label = label.when(*case)
    return label.otherwise(default)


@dataclass(frozen=True)
class ThresholdClassifier:
    """Labels a number by the first threshold it meets or exceeds. Null maps to the default."""

    limits: Mapping[str, float]
    default: str

    def __call__(self, value: ColumnLike) -> Column:
        value = as_column(value)
        cases = [
            (value >= threshold, label) for label, threshold in self.limits.items()
        ]
        return first_matching_label(cases, self.default)


@dataclass(frozen=True)
class GroupClassifier:
    """Labels a value by group membership. Null maps to the default."""

    members: Mapping[str, Sequence[str | int]]
    default: str

    def __call__(self, value: ColumnLike) -> Column:
        value = as_column(value)
        cases = [
            (value.isin(*members), label) for label, members in self.members.items()
        ]
        return first_matching_label(cases, self.default)


# Brazil's five regions and their state codes.
region = GroupClassifier(
    {
        "Southeast": ("SP", "RJ", "MG", "ES"),
        "Northeast": ("BA", "PE", "CE", "RN", "PB", "AL", "SE", "PI", "MA"),
        "South": ("SC", "RS", "PR"),
        "Center-West": ("DF", "GO", "MT", "MS"),
        "North": ("AM", "RR", "AP", "PA", "TO", "AC", "RO"),
    },
    "Unknown",
)

# Payment terms by number of installments.
payment_term_category = GroupClassifier(
    {"Immediate": (1,), "Short-term": (2, 3), "Medium-term": (4, 5, 6)}, "Long-term"
)

# Sentiment by review score.
sentiment = GroupClassifier(
    {
        "Very Positive": (5,),
        "Positive": (4,),
        "Neutral": (3,),
        "Negative": (2,),
        "Very Negative": (1,),
    },
    "Unknown",
)

# Customer segments by lifetime value in BRL.
customer_segment = ThresholdClassifier(
    {"High Value": 1000, "Medium Value": 500}, "Low Value"
)

# Product sales categories by units sold.
sales_category = ThresholdClassifier(
    {"Best Seller": 100, "Popular": 50, "Moderate Sales": 10}, "Low Sales"
)

# Order and product rating categories by mean review score.
RATING_LIMITS = {"Excellent": 4.5, "Very Good": 4, "Good": 3, "Fair": 2, "Poor": 1}
order_rating_category = ThresholdClassifier(RATING_LIMITS, "No Rating")
product_rating_category = ThresholdClassifier(RATING_LIMITS, "Not Rated")

# Seller tiers by revenue in BRL, excluding freight.
seller_tier = ThresholdClassifier(
    {"Top Tier": 50000, "High Volume": 20000, "Medium Volume": 5000}, "Emerging"
)

# Seller performance by on-time delivery percentage.
delivery_performance = ThresholdClassifier(
    {"Excellent": 95, "Good": 85, "Fair": 70}, "Needs Improvement"
)

# Table quality bands by data quality score.
quality_band = ThresholdClassifier({"green": 90, "yellow": 70}, "red")
