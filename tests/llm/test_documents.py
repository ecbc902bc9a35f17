"""Tests for joining a large DataFrame to a lookup table that matches few of its rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimsift.llm.documents import prefiltered_join
from claimsift.llm.storage import stored
from tests.comparing import collect_rows


@pytest.mark.usefixtures("sixteen_tasks")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_spreads_skewed_key_without_losing_rows(spark, how):
    skewed_df = spark.range(30_000).selectExpr("id", "if(id < 10000, 0, id) AS key")
    lookup_df = stored(spark.range(27_000).selectExpr("id AS key", "id % 7 AS value"))
    expected = [(row_id, row_id % 7 * (row_id >= 10_000)) for row_id in range(27_000)]
    if how == "left":
        expected += [(row_id, None) for row_id in range(27_000, 30_000)]

    def max_partition_fraction(salted):
        joined_df = prefiltered_join(skewed_df, lookup_df, "key", how, salted)
        actual = collect_rows(joined_df.select("id", "value", F.spark_partition_id()))
        assert sorted(row[:2] for row in actual) == expected
        return max(Counter(partition_id for *_, partition_id in actual).values()) / len(
            actual
        )

    assert max_partition_fraction(salted=False) > 1 / 3
    assert max_partition_fraction(salted=True) < 0.2
