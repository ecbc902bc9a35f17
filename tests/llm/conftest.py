"""Shared fixtures for the corpus operator tests."""

import pytest

from claimsift.session import default_settings


@pytest.fixture
def sixteen_tasks(spark):
    """Use 16 shuffle partitions and disable AQE so Spark does not coalesce or split them."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
