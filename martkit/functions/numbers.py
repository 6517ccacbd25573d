"""Parse numbers from raw strings with stricter validation than a cast."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from martkit.functions.basics import ColumnLike, as_column

# Accepted string format for each numeric type.
NUMBER_PATTERNS = {
    "bigint": r"\A[+-]?\d++\z",
    "double": r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
}


def parse_as_type(text: ColumnLike, data_type: DataType) -> Column:
    """Parse a string as its declared type. Malformed or whitespace-padded numbers become null."""
    text = as_column(text)
    pattern = NUMBER_PATTERNS.get(data_type.simpleString())
    return F.when(text.rlike(pattern), text.try_cast(data_type)) if pattern else text
