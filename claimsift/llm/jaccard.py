"""Exact Jaccard similarity self-join on word shingles, optimized using set relations.

Following Wang, Qin, Lin, Zhang and Chang (2017), redundant work is skipped at two levels:

* Index level: inverted lists are scanned in blocks and pruned by position (``skip_lists``).
* Answer level: a near-duplicate set (follower) is assigned to a leader, and its overlaps are
  computed incrementally from the leader's using their symmetric difference (``set_families``).

A leader and its followers form a family, with one entry per inverted list. Identical sets are
deduplicated first, so even a million duplicates or near-duplicates yield no pairs among themselves.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm.arrays import to_list_array
from claimsift.llm.documents import (
    doc_id,
    prefiltered_join,
    row_key,
    exclude_rows,
    wrap_documents,
)
from claimsift.llm.set_families import SetFamily, find_similar_members, meets_threshold
from claimsift.llm.shingles import RANK_HASH_BITS, ShingleFrequencyOrder, shingle_sets
from claimsift.llm.skip_lists import find_candidate_pairs, prefix_length
from claimsift.llm.storage import stored
from claimsift.llm.tasks import Columns, map_partitions, map_texts
from claimsift.operators.components import connected_components
from claimsift.operators.joins import HotKeys, lookup_join, pair_join

_PROFILE_SCHEMA = (
    "row long, doc_id long, size int, fingerprint binary, commonness float,"
    " sketch array<long>, prefix array<long>"
)

# MinHash sketch size, and the minimum number of sketch hashes that must vote for a leader.
_SKETCH_SIZE, _VOTES = 8, 4

# Families are compared in blocks of roughly this many members or this many changed shingles.
_BLOCK_MEMBERS, _BLOCK_CHANGES = 512, 1 << 18


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    words yields one shingle. Null or empty text yields none and never matches. Each row is a
    document: repeated rows are duplicates of each other, and IDs are only used to label groups.
    Shingles and rows are compared by 64-bit hash. Empty input produces empty output.

    ``order_slots`` is the size in bytes of the shingle frequency table. It only affects
    performance, and should exceed the number of shingles shared by more than 50 documents.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        shingle_words: int = 5,
        order_slots: int = 1 << 24,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must lie above 0 and at most at 1.")
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._width = shingle_words
        self._texts = docs.select(row_key(), doc_id(), "text")
        self._profiles = stored(
            self._profile(
                ShingleFrequencyOrder(self._texts, shingle_words, order_slots)
            )
        )
        self._copies = stored(self._find_copies())
        self._followers = stored(self._follow(stored(self._choose_leaders())))
        self.candidates = stored(
            find_candidate_pairs(self._entries(), float(self._threshold))
        )

    def groups(self) -> DataFrame:
        """Return each row's connected component: ``row``, ``doc_id``, ``n_shingles``,
        ``component_id`` (the smallest ID in the component), ``component_size`` and ``is_first``
        (true for the component's representative row and any repeats of that row)."""
        edges = self._compare(self.candidates, every_link=False)
        roots = stored(
            connected_components(edges.select("a", "b")).toDF("family", "root")
        )
        families = self._followers.select(F.col("row").alias("set"), "family")
        rows = prefiltered_join(
            self._rows_with_sets(), families, "set", "left", salted=True
        )
        rows = stored(rows.withColumn("family", F.coalesce("family", "set")))
        rows = lookup_join(rows, roots, ["family"], "left")
        rows = rows.withColumn("root", F.coalesce("root", "family"))
        labelled_df = _with_group_representative(rows, "root").withColumnsRenamed(
            {
                "size": "n_shingles",
                "first_id": "component_id",
                "n_rows": "component_size",
            }
        )
        return labelled_df.select(
            "row", "doc_id", "n_shingles", "component_id", "component_size", "is_first"
        )

    def members(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``set_id``, the smallest ID with the same shingles."""
        labelled_df = _with_group_representative(self._rows_with_sets(), "set")
        return labelled_df.select("doc_id", F.col("first_id").alias("set_id"))

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets as ``set_a``, ``set_b`` and ``similarity``.

        The output is quadratic in a text's near-duplicates; ``groups`` avoids listing these pairs.
        """
        self_pairs = self._followers.select(
            F.col("family").alias("a"), F.col("family").alias("b")
        )
        links = stored(
            self._compare(self.candidates.union(self_pairs.distinct()), every_link=True)
        )
        set_ids = stored(
            self._rows_with_sets().groupBy("set").agg(F.min("doc_id").alias("id"))
        )
        for side in "ab":
            links = lookup_join(links, set_ids.toDF(side, f"id_{side}"), [side])
        ids = F.sort_array(F.array("id_a", "id_b"))
        return links.select(ids[0].alias("set_a"), ids[1].alias("set_b"), "similarity")

    def _profile(self, order: ShingleFrequencyOrder) -> DataFrame:
        """Compute each set's search profile, which is less than a third of the set's size."""
        width = self._width
        threshold = float(self._threshold)

        def profile_batch(batch: pa.RecordBatch) -> Columns:
            sets = shingle_sets(batch["text"], width)
            sizes = [len(shingles) for shingles in sets]
            set_ranks = np.split(
                order.ranks(np.concatenate(sets)), np.cumsum(sizes)[:-1]
            )
            return (
                batch["row"],
                batch["doc_id"],
                sizes,
                [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                [
                    float((ranks >> RANK_HASH_BITS).sum()) / max(len(ranks), 1)
                    for ranks in set_ranks
                ],
                to_list_array([shingles[:_SKETCH_SIZE] for shingles in sets]),
                to_list_array(
                    [
                        np.sort(ranks)[: prefix_length(len(ranks), threshold)]
                        for ranks in set_ranks
                    ]
                ),
            )

        return map_texts(self._texts, profile_batch, _PROFILE_SCHEMA)

    def _find_copies(self) -> DataFrame:
        """Map each ``row`` with a duplicate shingle set to its representative row, ``set``."""
        rows = self._profiles.filter("size > 0").select("row", "fingerprint")
        sets = rows.groupBy("fingerprint").agg(
            F.min("row").alias("set"), F.max("row").alias("last")
        )
        duplicates = lookup_join(
            rows, sets.filter("set != last").drop("last"), ["fingerprint"]
        )
        return duplicates.filter("row != set").select("row", "set").distinct()

    def _rows_with_sets(self) -> DataFrame:
        rows = self._profiles.select("row", "doc_id", "size")
        joined_df = lookup_join(rows, self._copies, ["row"], "left")
        return joined_df.withColumn("set", F.coalesce("set", "row"))

    def _choose_leaders(self) -> DataFrame:
        """Assign candidate leaders as ``family``. A poor choice affects runtime, not recall.

        Similarly sized sets that share a sketch hash vote for the set whose shingles are most
        frequent, which among near-duplicates is the least modified one.
        """
        distinct_sets = prefiltered_join(self._profiles, self._copies, "row", "anti")
        hashes = distinct_sets.select(
            "row", "size", "commonness", F.explode("sketch").alias("hash")
        )
        bucket = F.xxhash64("hash", F.floor(F.log2("size"))).alias("bucket")
        bucketed_df = hashes.select("row", "commonness", bucket)
        bucket_leaders = bucketed_df.groupBy("bucket").agg(
            F.max_by("row", F.col("commonness") + F.col("row") / 2.0**84).alias(
                "family"
            ),
            F.count("*").alias("voters"),
        )
        shared_buckets = stored(bucket_leaders.filter("voters > 1").drop("voters"))
        votes = (
            prefiltered_join(bucketed_df, shared_buckets, "bucket", salted=True)
            .groupBy("row", "family")
            .count()
        )
        assignments = stored(
            votes.filter(f"count >= {_VOTES} AND row != family")
            .groupBy("row")
            .agg(F.max(F.struct("count", "family"))["family"].alias("family"))
        )
        return assignments.join(
            assignments.select(F.col("family").alias("row")).distinct(), "row", "anti"
        )

    def _follow(self, assignments: DataFrame) -> DataFrame:
        """Return the sets that match their leader, with the symmetric difference as ``changes``.

        Texts are shuffled instead of shingle sets because they are half the size.
        """
        width, threshold = self._width, self._threshold

        def diff_against_leader(batch: pa.RecordBatch) -> Columns:
            pairs = list(
                zip(*(shingle_sets(batch[name], width) for name in ("text", "leader")))
            )
            diffs = [np.setxor1d(*pair, assume_unique=True) for pair in pairs]
            total_sizes = np.array(
                [len(follower) + len(leader) for follower, leader in pairs]
            )
            diff_sizes = np.array([len(diff) for diff in diffs])
            is_match = meets_threshold(
                total_sizes - diff_sizes, total_sizes + diff_sizes, threshold
            )
            columns = batch["row"], batch["family"], to_list_array(diffs)
            return [column.filter(is_match) for column in columns]

        leaders = self._texts_of(
            assignments.select(F.col("family").alias("row")).distinct()
        )
        hot_keys = HotKeys(assignments, ["family"])
        joined_df = hot_keys.scatter(self._texts_of(assignments)).join(
            hot_keys.replicate(leaders.toDF("family", "leader")).hint("merge"),
            ["family", *hot_keys.salts],
        )
        return map_texts(
            joined_df, diff_against_leader, "row long, family long, changes array<long>"
        )

    def _texts_of(self, rows: DataFrame) -> DataFrame:
        """Look up the ``text`` for a small set of distinct ``rows``."""
        return prefiltered_join(self._texts.drop("doc_id"), rows, "row").dropDuplicates(
            ["row"]
        )

    def _sets_of(self, rows: DataFrame) -> DataFrame:
        """Recompute sorted ``shingles`` from the text of a small set of distinct ``rows``."""
        width = self._width

        def shingle_batch(batch: pa.RecordBatch) -> Columns:
            sets = shingle_sets(batch["text"], width)
            return batch["row"], to_list_array(
                [np.sort(shingles.view(np.int64)) for shingles in sets]
            )

        return map_texts(
            self._texts_of(rows), shingle_batch, "row long, shingles array<long>"
        )

    def _entries(self) -> DataFrame:
        """Build the inverted index: one entry per prefix shingle, merging followers by leader."""

        def explode_prefixes(sets: DataFrame) -> DataFrame:
            exploded_df = sets.select(
                "family", "size", F.posexplode("prefix").alias("position", "rank")
            )
            return exploded_df.selectExpr(
                "rank", "family", "size", "size - position AS left"
            )

        families = self._followers.select("row", "family")
        excluded_rows = self._copies.select("row").union(families.select("row"))
        leaders = prefiltered_join(
            self._profiles, excluded_rows, "row", "anti"
        ).withColumnRenamed("row", "family")
        follower_entries = explode_prefixes(
            prefiltered_join(self._profiles, families, "row")
        ).groupBy("rank", "family")
        return explode_prefixes(leaders).union(
            follower_entries.agg(F.min("size"), F.max("left"))
        )

    def _compare(self, pairs: DataFrame, every_link: bool) -> DataFrame:
        """Verify candidate family pairs. Return ``a``, ``b`` and ``similarity`` for matching
        members if ``every_link`` is set, otherwise only for matching families."""
        threshold = self._threshold

        def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for a, b, *fields in zip(*batch.columns):
                    family_a = SetFamily.of(*fields[:2])
                    family_b = SetFamily.of(*fields[2:])
                    rows_a, rows_b, similarity = find_similar_members(
                        family_a, family_b, threshold
                    )
                    if every_link:
                        dedup_mask = (rows_a < rows_b) | (a != b)
                        yield rows_a[dedup_mask], rows_b[dedup_mask], similarity[
                            dedup_mask
                        ]
                    elif len(similarity):
                        yield [a], [b], [similarity.max()]

        families = pairs.select(F.explode(F.array("a", "b")).alias("family")).distinct()
        leaders = stored(self._sets_of(families.toDF("row"))).toDF("family", "leader")
        blocks = stored(
            lookup_join(
                self._blocks_of(families),
                leaders,
                ["family"],
                skewed_like=self._followers,
            )
        )
        block_pairs = pairs
        for side in "ab":
            side_blocks = blocks.toDF(side, f"members_{side}", f"leader_{side}")
            block_pairs = pair_join(block_pairs, side_blocks, [side], skewed_like=pairs)
        block_pairs = block_pairs.select(
            "a", "b", "leader_a", "members_a", "leader_b", "members_b"
        )
        return map_partitions(
            block_pairs, compare_batches, "a long, b long, similarity double"
        )

    def _blocks_of(self, families: DataFrame) -> DataFrame:
        """Split family members into blocks of bounded size. Leaders have empty ``changes``."""
        leaders = families.selectExpr(
            "family AS row", "family", "cast(array() AS array<long>) changes"
        )
        members = leaders.unionByName(
            lookup_join(self._followers, families, ["family"], "semi")
        )
        size_ratio = F.greatest(
            F.count("*") / _BLOCK_MEMBERS, F.sum(F.size("changes")) / _BLOCK_CHANGES
        )
        block_counts = members.groupBy("family").agg(F.ceil(size_ratio).alias("blocks"))
        assigned_df = lookup_join(members, block_counts, ["family"]).withColumn(
            "block", F.pmod("row", "blocks")
        )
        members_agg = F.collect_list(F.struct("row", "changes")).alias("members")
        return assigned_df.groupBy("family", "block").agg(members_agg).drop("block")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, preserving all columns.

    Texts with no words are never grouped and are all kept. See ``JaccardJoin`` for other cases.
    """
    groups = (
        JaccardJoin(docs, threshold, shingle_words)
        .groups()
        .filter("component_size > 1")
    )
    row_counts = groups.groupBy("row", "is_first").count()
    duplicates = stored(row_counts.filter("NOT is_first OR count > 1").drop("count"))
    unique_docs = exclude_rows(docs, duplicates.select("row"))
    repeated_keys = duplicates.filter("is_first").select("row")
    if repeated_keys.isEmpty():
        return unique_docs
    representatives = prefiltered_join(
        wrap_documents(docs), repeated_keys, "row", "semi"
    ).dropDuplicates(["row"])
    return unique_docs.union(representatives.select("document.*"))


def _with_group_representative(rows: DataFrame, key: str) -> DataFrame:
    """Add ``first_id``, ``n_rows`` and ``is_first`` per ``key``. Empty sets are singletons."""
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("first")
    groups = (
        rows.filter("size > 0")
        .groupBy(key)
        .agg(representative, F.count("*").alias("n_rows"))
    )
    return lookup_join(rows, groups.filter("n_rows > 1"), [key], "left").withColumns(
        {
            "first_id": F.coalesce("first.doc_id", "doc_id"),
            "n_rows": F.coalesce("n_rows", F.lit(1)),
            "is_first": F.coalesce("first.row", "row") == F.col("row"),
        }
    )
