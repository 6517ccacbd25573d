"""Helpers shared by the other column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Coerce a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def is_true(condition: Column) -> Column:
    """Convert a nullable condition to a boolean flag, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def nan_to_null(value: ColumnLike) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def finite_or_null(value: ColumnLike) -> Column:
    """Cast to double, returning null for NaN and infinite values."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, divisor)
