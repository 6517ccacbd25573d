"""Pre-filter a large table before an exact join, transferring key hashes instead of full keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.operators.sizes import broadcast_if_small

KEY_HASH_COLUMN = "_key_hash"


def rough_key_filter(chosen: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return an approximate filter that keeps all rows whose key (including null) is in `chosen`.

    Keys are matched by their 32-bit hashes, so collisions can cause false positives. The hash set
    is broadcast if it is small enough.
    """
    hashes = broadcast_if_small(
        chosen.select(F.hash(key).alias(KEY_HASH_COLUMN)).distinct()
    )
    return lambda df: df.join(
        hashes, F.hash(key) == F.col(KEY_HASH_COLUMN), "left_semi"
    )
