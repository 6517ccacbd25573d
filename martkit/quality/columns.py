"""Unpivot multiple tables into long format so one aggregation can profile all their columns."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from martkit.functions.basics import finite_or_null, nan_to_null, quoted
from martkit.operators.frames import literal_rows, union_all
from martkit.sources.exports import Tables


def column_of(field: StructField) -> Column:
    return F.col(quoted(field.name))


def present_value(field: StructField) -> Column:
    """Return the field's column, normalizing NaN to null and -0.0 to 0.0."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return nan_to_null(column_of(field)) + 0.0
    return column_of(field)


@dataclass(frozen=True)
class Cells:
    """Column values in long format.

    `values` has a (`column_id`, `value`) row per non-null cell; `catalog` maps IDs to metadata.
    """

    values: DataFrame
    catalog: DataFrame

    @classmethod
    def by_type(cls, tables: Tables) -> list["Cells"]:
        """Unpivot all columns into one `Cells` per data type, preserving exact values."""
        tables = dict(tables)
        types = dict.fromkeys(
            field.dataType for df in tables.values() for field in df.schema
        )
        return [
            cls._gather(tables, dtype.__eq__, dtype.simpleString(), present_value)
            for dtype in types
        ]

    @classmethod
    def of_hashes(cls, tables: Tables) -> "Cells":
        """Unpivot all columns, hashing each value."""

        def hash_value(field: StructField) -> Column:
            value = present_value(field)
            return F.when(value.isNotNull(), F.xxhash64(value))

        return cls._gather(tables, lambda _: True, "bigint", hash_value)

    @classmethod
    def of_text(cls, tables: Tables) -> "Cells":
        return cls._gather(
            tables, lambda dtype: isinstance(dtype, StringType), "string", column_of
        )

    @classmethod
    def of_numbers(cls, tables: Tables) -> "Cells":
        """Unpivot numeric and boolean columns as finite doubles."""
        return cls._gather(
            tables,
            lambda dtype: isinstance(dtype, (NumericType, BooleanType)),
            "double",
            lambda field: finite_or_null(column_of(field)),
        )

    @classmethod
    def _gather(
        cls,
        tables: Tables,
        type_filter: Callable[[DataType], bool],
        value_type: str,
        extract_value: Callable[[StructField], Column],
    ) -> "Cells":
        catalog, unpivoted_dfs = [], []
        for table_name, df in tables.items():
            spark, columns = df.sparkSession, []
            for position, field in enumerate(df.schema, 1):
                if type_filter(field.dataType):
                    column_id = str(len(catalog))
                    data_type = field.dataType.simpleString()
                    catalog.append(
                        (column_id, table_name, field.name, position, data_type)
                    )
                    columns.append(
                        extract_value(field).cast(value_type).alias(column_id)
                    )
            if columns:
                unpivoted_dfs.append(
                    df.select(*columns).unpivot([], None, "column_id", "value")
                )
        empty_df = literal_rows(spark, [], f"column_id string, value {value_type}")
        return cls(
            union_all([empty_df, *unpivoted_dfs]).where("value IS NOT NULL"),
            literal_rows(
                spark,
                catalog,
                "column_id string, table_name string, column_name string,"
                " position bigint, data_type string",
            ),
        )

    def per_column(self, *aggregates: Column) -> DataFrame:
        return self.values.groupBy("column_id").agg(*aggregates)

    def beside(self, statistics: DataFrame) -> DataFrame:
        """Join each cell to its column's statistics, broadcast as they have one row per column."""
        return self.values.join(F.broadcast(statistics), "column_id")

    def named(
        self, statistics: DataFrame, *extra_columns: str, how: str = "left"
    ) -> DataFrame:
        """Replace `column_id` with table and column names, keeping empty columns by default."""
        metadata = self.catalog.select(
            "column_id", "table_name", "column_name", *extra_columns
        )
        return metadata.join(statistics, "column_id", how).drop("column_id")
