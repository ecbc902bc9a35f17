"""Test that joins and rankings stay exact and balanced when a hot key holds a third of the rows."""

import statistics
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from claimsift.functions.literals import create_literal_df
from claimsift.operators.joins import HotKeys, RepeatedJoin, lookup_join, pair_join
from claimsift.operators.ordering import (
    with_cumulative_aggregates,
    compute_exact_medians,
    top_per_group,
)
from claimsift.workspace import materialize
from tests.comparing import get_physical_plan, collect_rows

ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which a third of the rows are identical and some keys are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 0 THEN id % 2000 END AS key"
    df = spark.range(ROWS, numPartitions=16).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS value"
    )
    return materialize(df)


@pytest.fixture(scope="module")
def lookup(spark):
    """Return a lookup table with half of the join keys missing and some duplicated."""
    return spark.range(1100).selectExpr("nullif(id % 1000, 7) AS key", "id AS found")


@pytest.fixture
def sixteen_fixed_tasks(spark, nothing_is_small):
    """Use 16 shuffle partitions and disable adaptive query execution."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    spark.conf.unset("spark.sql.adaptive.enabled")


def largest_task_share(df):
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task at the end of its first attempt."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def assert_same_join(actual, expected):
    assert sorted(actual.columns) == sorted(expected.columns)
    assert Counter(collect_rows(actual, *expected.columns)) == Counter(
        collect_rows(expected)
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    assert_same_join(
        lookup_join(skewed, lookup, ["key"], how), skewed.join(lookup, "key", how)
    )


@pytest.mark.usefixtures("sixteen_fixed_tasks")
def test_salted_join_distributes_identical_rows(skewed, lookup):
    assert largest_task_share(skewed.join(lookup, "key", "left")) > 0.45
    assert largest_task_share(lookup_join(skewed, lookup, ["key"], "left")) < 0.25


@pytest.mark.usefixtures("sixteen_fixed_tasks")
@pytest.mark.parametrize("join", [lookup_join, pair_join])
def test_join_distributes_hot_key_from_single_file(skewed, lookup, join):
    single_file_df = materialize(skewed.coalesce(1))
    joined_df = join(single_file_df, lookup.filter("found < 1000"), ["key"], "left")
    assert largest_task_share(joined_df) < 0.2


def test_salt_is_independent_of_shuffled_row_order(skewed):
    hot_keys = HotKeys(skewed, ["key"])
    indexed_df = skewed.withColumn("n", F.monotonically_increasing_id())
    ascending_rows, descending_rows = (
        collect_rows(
            hot_keys.scatter(
                indexed_df.repartition(1).sortWithinPartitions(order).limit(ROWS)
            )
        )
        for order in (F.asc("n"), F.desc("n"))
    )
    assert (
        set(ascending_rows) == set(descending_rows)
        and len({row[-1] for row in ascending_rows}) > 3
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_task_retries_do_not_drop_or_duplicate_salted_rows(skewed, lookup):
    joined_df = lookup_join(
        fail_first_task_attempt(skewed),
        fail_first_task_attempt(lookup),
        ["key"],
        "left",
        skewed,
    )
    assert_same_join(
        materialize(fail_first_task_attempt(joined_df)),
        skewed.join(lookup, "key", "left"),
    )


def test_uniform_keys_are_not_salted(spark):
    assert HotKeys(spark.range(100_000), ["id"]).salts == []


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    df = spark.range(10_000_000)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(df, df.filter("id < 10"), ["id"])
    )
    large_lookup_df = spark.range(2_000_000).withColumn("noise", F.xxhash64("id"))
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, large_lookup_df, ["id"])
    )


@pytest.mark.usefixtures("sixteen_fixed_tasks")
def test_pair_join_distributes_key_skewed_on_both_sides(skewed):
    left_df = materialize(skewed.sample(0.04, seed=1))
    right_df = materialize(skewed.sample(0.04, seed=2).toDF("key", "other"))
    pairs_df = pair_join(left_df, right_df, ["key"])
    assert_same_join(pairs_df, left_df.join(right_df, "key"))
    assert largest_task_share(pairs_df) < 0.25


@pytest.mark.usefixtures("sixteen_fixed_tasks")
def test_left_join_to_skewed_table_keeps_unmatched_rows_once(skewed, lookup):
    pairs_df = pair_join(lookup, skewed, ["key"], "left")
    assert_same_join(pairs_df, lookup.join(skewed, "key", "left"))
    assert largest_task_share(pairs_df) < 0.3


@pytest.mark.usefixtures("nothing_is_small")
def test_repeated_join_shuffles_only_lookup_and_unpersists_on_exit(skewed, lookup):
    with RepeatedJoin(skewed) as repeated_join:
        plan_tree = get_physical_plan(repeated_join.to(lookup, "key")).split("\n\n")[0]
        assert "Exchange" not in plan_tree[: plan_tree.index("InMemoryRelation")]
        assert_same_join(repeated_join.to(lookup, "key"), skewed.join(lookup, "key"))
    assert "InMemoryRelation" not in get_physical_plan(repeated_join.to(lookup, "key"))


@pytest.mark.usefixtures("either_route")
def test_cumulative_sums_match_reference(skewed):
    expected, sums = [], Counter()
    for key, value in sorted(collect_rows(skewed), key=lambda row: row[1]):
        expected.append((key, value, sums[key] or None))
        sums[key] += value + 1
    cumulative_df = with_cumulative_aggregates(
        skewed.withColumn("n", F.col("value") + 1), ["key"], ["value"], "n"
    )
    actual = collect_rows(cumulative_df, "key", "value", "n_before", "n_overall")
    assert Counter(actual) == Counter((*row, sums[row[0]]) for row in expected)


@pytest.mark.usefixtures("sixteen_fixed_tasks")
def test_cumulative_sum_distributes_single_group_across_tasks(skewed):
    single_group_df = skewed.withColumn("key", F.lit(0))
    cumulative_df = with_cumulative_aggregates(
        single_group_df, ["key"], ["value"], "value"
    )
    assert largest_task_share(cumulative_df.filter("value_before >= 0")) < 0.3


@pytest.mark.usefixtures("either_route")
def test_medians_are_exact(spark):
    groups = [
        [5.0],
        [1.0, 2.0],
        [1.0, 1.0, 9.0],
        [-3.0, 0.0, 0.0, 7.0],
        [1.0, 1.0, 4.0, 4.0],
    ]
    value_counts = [
        (key, *pair)
        for key, values in enumerate(groups)
        for pair in Counter(values).items()
    ]
    counts_df = create_literal_df(
        spark, value_counts, "key int, value double, count long"
    )
    medians = dict(
        collect_rows(compute_exact_medians(counts_df, ["key"], "value", "median"))
    )
    assert medians == dict(enumerate(map(statistics.median, groups)))


def test_top_per_group_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_per_group(skewed, ["key"], ["value"], 5, "place"))
    assert "row_number(), 5, Partial" in plan
