"""Expressions for grouping keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prepend_key_hash(*keys: str) -> list[Column | str]:
    """Prepend a hash to ``keys`` to speed up sort-based grouping without changing the groups.

    Spark sorts fastest when the 8-byte sort prefix decides the order, but most IDs share that prefix.
    """
    return [F.xxhash64(*keys), *keys]
