"""Equi-joins that keep partitions balanced when join keys are skewed.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle and
nothing downstream relies on their partitioning. Joining rows back to their own aggregate, as
the rules do, meets neither condition, so hot keys are salted here.
"""

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.literals import create_literal_df
from claimsift.workspace import is_broadcastable, materialize

# Sampling only affects how rows are partitioned, never the join result.
_SAMPLE_FRACTION = 0.01
_SALT_BUCKETS_PER_PARTITION = 4

# Maximum number of 64-bit words (one per row) in a bitmap filter, regardless of key count.
_BITMAP_WORDS = 1 << 19

# Plans with only these nodes produce a partition's rows in the same order on every task attempt.
_ORDER_PRESERVING_NODES = {
    "Relation",
    "LocalRelation",
    "Range",
    "Project",
    "Filter",
    "Generate",
    "Union",
}


class KeySample:
    """A sample of key columns, lazily materialised in one pass and shared across joins."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._drawn = rows.select(*columns).sample(_SAMPLE_FRACTION, seed=0)

    @cached_property
    def rows(self) -> DataFrame:
        return materialize(self._drawn)


class HotKeys:
    """Lazily detect and salt the keys that would overload a shuffle partition.

    Each hot key is split into salt buckets sized at a fixed fraction of the average partition.
    The number of hot keys is therefore bounded by the partition count, regardless of data size.
    """

    def __init__(
        self, rows: DataFrame | KeySample, keys: Sequence[str], salt_col: str = "_salt"
    ):
        self._rows = rows
        self._keys = list(keys)
        self._salt = salt_col

    @property
    def salts(self) -> list[str]:
        """The salt column to append to the join keys, or an empty list if no key is hot.

        Salt values start at 1 for hot keys and are 0 for all other keys.
        """
        return [self._salt] if self._pieces else []

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each hot-key row to one salt bucket, deterministically across task retries.

        The salt is derived from row position, so even identical rows in one file are spread out.
        """
        bucket_expr = "1 + pmod(hash(monotonically_increasing_id()), _pieces)"
        return self._salted(rows, f"coalesce({bucket_expr}, 0)", in_fixed_order=True)

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot-key row to all of that key's salt buckets."""
        return self._salted(rows, "explode(coalesce(sequence(1, _pieces), array(0)))")

    @cached_property
    def _pieces(self) -> dict[int, int]:
        """The number of salt buckets for each hot key, indexed by key hash."""
        if isinstance(self._rows, KeySample):
            sample = self._rows.rows
        else:
            sample = self._rows.select(*self._keys).sample(_SAMPLE_FRACTION, seed=0)
        num_partitions = int(
            sample.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        key_counts = sample.groupBy(F.xxhash64(*self._keys).alias("key")).count()
        key_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
        num_buckets = F.ceil(
            key_fraction * num_partitions * _SALT_BUCKETS_PER_PARTITION
        ).alias("pieces")
        # Ignore keys sampled only once, which would falsely appear hot in a small sample.
        return dict(
            key_counts.filter("count > 1")
            .select("key", num_buckets)
            .filter("pieces > 1")
            .collect()
        )

    def _salted(
        self, rows: DataFrame, salt_expr: str, in_fixed_order: bool = False
    ) -> DataFrame:
        if not self._pieces:
            return rows
        bucket_counts = create_literal_df(
            rows.sparkSession, self._pieces.items(), "_key long, _pieces int"
        )
        hashed = rows.withColumn("_key", F.xxhash64(*self._keys))
        with_buckets = hashed.join(F.broadcast(bucket_counts), "_key", "left")
        if in_fixed_order and not _get_plan_node_types(rows) <= _ORDER_PRESERVING_NODES:
            with_buckets = with_buckets.sortWithinPartitions(F.xxhash64(*rows.columns))
        return with_buckets.withColumn(self._salt, F.expr(salt_expr)).drop(
            "_key", "_pieces"
        )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key (inner, left, semi or anti).

    The lookup is broadcast only if it fits the session's broadcast threshold. A derived lookup
    estimated to be larger is materialised to get its actual size. Above the threshold, both sides
    are shuffled and the hot keys of ``rows`` are salted. ``skewed_like`` is an optional source
    with the same keys that is cheaper to sample.
    """
    keys = list(keys)
    if not is_broadcastable(lookup):
        if is_broadcastable(rows):
            return rows.join(lookup, keys, how)
        if not _get_plan_node_types(lookup) <= {"Relation", "Project"}:
            lookup = materialize(lookup.dropna(subset=keys))
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    hot_keys = HotKeys(rows if skewed_like is None else skewed_like, keys)
    return (
        hot_keys.scatter(rows)
        .join(hot_keys.replicate(lookup), keys + hot_keys.salts, how)
        .drop(*hot_keys.salts)
    )


def pair_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skewed_like: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Perform an inner or left join that handles key skew on either or both sides.

    ``skewed_like`` is a table with the same keys as ``left`` that is cheaper to sample.
    """
    keys = list(keys)
    if is_broadcastable(right) or (how == "inner" and is_broadcastable(left)):
        return left.join(right, keys, how)
    right = right.dropna(subset=keys).withColumn("_matched", F.lit(True))
    left_hot_keys = HotKeys(
        left if skewed_like is None else skewed_like, keys, "_left_salt"
    )
    right_hot_keys = HotKeys(right, keys, "_right_salt")
    salt_cols = left_hot_keys.salts + right_hot_keys.salts
    left = right_hot_keys.replicate(left_hot_keys.scatter(left))
    joined = left.join(
        left_hot_keys.replicate(right_hot_keys.scatter(right)), keys + salt_cols, how
    )
    if right_hot_keys.salts:
        # A key that is hot on the right always matches, so drop unmatched rows from empty buckets.
        joined = joined.filter("_matched OR _right_salt = 0")
    return joined.drop(*salt_cols, "_matched")


def with_possible_match(
    rows: DataFrame, filter_keys: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` that is false only for rows with no match in ``filter_keys``.

    Matching uses all columns of ``filter_keys``. A bounded-size bitmap is broadcast to avoid
    shuffling ``rows``; its false positive rate grows with the number of keys.
    """
    key_hash = F.xxhash64(*filter_keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = filter_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = rows.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    might_match = F.coalesce(F.col("_bits").bitwiseAND(bit_mask), F.lit(0)) != 0
    return probed.withColumn(output_col, might_match).drop("_word", "_bits")


def prefilter_by_bitmap(rows: DataFrame, filter_keys: DataFrame) -> DataFrame:
    """Filter ``rows`` using ``with_possible_match`` to reduce the shuffle in a later join."""
    return (
        with_possible_match(rows, filter_keys, "_possible")
        .filter("_possible")
        .drop("_possible")
    )


class RepeatedJoin(AbstractContextManager):
    """Inner-join materialised ``rows`` to successive lookups, shuffling them at most once per key.

    On the first lookup too large to broadcast, the rows are salted, repartitioned, sorted and
    cached; after that only the lookups are shuffled. The cache is released on exit, so materialise
    results inside the ``with`` block.
    """

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._placed: dict[str, tuple[DataFrame, HotKeys]] = {}

    def to(self, lookup: DataFrame, key: str) -> DataFrame:
        if is_broadcastable(lookup):
            # Prefer a cached copy: grouping by the key it is partitioned on needs no shuffle.
            cached_dfs = (
                cached.drop(*hot_keys.salts)
                for cached, hot_keys in self._placed.values()
            )
            return next(cached_dfs, self._rows).join(F.broadcast(lookup), key)
        return self._in_place(lookup, key)

    def to_groups(self, df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
        """Aggregate ``df`` by ``key`` and join the rows to the result.

        ``df`` should be at most about as large as the rows. The aggregation co-partitions it with
        them, so there is one shuffle and no broadcast. Rows within the broadcast threshold are
        coalesced to a single partition and need no shuffle.
        """
        if is_broadcastable(self._rows):
            aggregated = df.coalesce(1).groupBy(key).agg(*aggregates)
            return self._rows.coalesce(1).join(aggregated.hint("shuffle_hash"), key)
        return self._in_place(df.groupBy(key).agg(*aggregates), key)

    def _in_place(self, lookup: DataFrame, key: str) -> DataFrame:
        if key not in self._placed:
            self._place(key)
        cached, hot_keys = self._placed[key]
        # Force a sort-merge join so that a small cached side is not rebroadcast for every lookup.
        joined = cached.join(
            hot_keys.replicate(lookup).hint("merge"), [key, *hot_keys.salts]
        )
        return joined.drop(*hot_keys.salts)

    def __exit__(self, *exc_info: object) -> None:
        for cached, _ in self._placed.values():
            cached.unpersist()

    def _place(self, key: str) -> None:
        hot_keys = HotKeys(self._rows, [key])
        join_keys = [key, *hot_keys.salts]
        cached = (
            hot_keys.scatter(self._rows)
            .repartition(*join_keys)
            .sortWithinPartitions(*join_keys)
            .persist()
        )
        self._placed[key] = cached, hot_keys
        # Populate the cache now; the planner does not know its partitioning until then.
        cached.count()


def _get_plan_node_types(rows: DataFrame) -> set[str]:
    """Return the node types in the optimised logical plan of ``rows``."""
    plan = rows._jdf.queryExecution().optimizedPlan().treeString()
    return set(re.findall(r"^[ :+-]*(\w+)", plan, re.MULTILINE))
