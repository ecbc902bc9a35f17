"""Generate candidate pairs for a set similarity join by prefix filtering on an inverted index.

Two sets of ``x`` and ``y`` shingles with a Jaccard similarity of ``t`` share at least
``t / (1 + t) * (x + y)`` shingles. Under a global ordering, their first common shingles therefore
come early: from each of them on, nearly that many shingles must remain in both sets.

Each shingle's posting list is split into blocks by set size, and each block is sorted by the
shingle's position in the sets. A probe scans a block only while enough shingles remain (positional
filter), and skips all blocks of larger sets (length filter).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm.arrays import concat_ranges, run_start_mask
from claimsift.llm.shingles import COUNTING_ODDS, RANK_HASH_BITS
from claimsift.llm.tasks import Columns, map_partitions, slice_by_weight

# A pair's prefixes must match on this fraction of its required overlap. This lengthens prefixes
# slightly, but prunes the many pairs that share only a phrase.
_PREFIX_MATCH_RATIO = 0.05

# Prevents floating-point rounding from pruning a pair that lies exactly on a bound.
_EPSILON = 1e-6

_PAIRS_PER_BATCH = 1 << 19


def prefix_length(set_size: int, threshold: float) -> int:
    """Return how many of a set's leading shingles must be indexed."""
    min_remaining = _min_remaining_ratio(threshold) * (1 + threshold) * set_size
    return set_size - math.ceil(min_remaining - _EPSILON) + 1


def find_candidate_pairs(
    postings_df: DataFrame, threshold: float, postings_per_shard: int = 1 << 16
) -> DataFrame:
    """Return the family pairs ``a`` < ``b`` that may contain similar sets.

    Each posting has a shingle ``rank``, a ``family`` with that shingle in a prefix, a lower bound
    on the set's ``size`` and an upper bound ``left`` on the shingles remaining from that position.
    Posting lists of shingles in more than ``postings_per_shard`` documents are probed in shards.
    """
    min_ratio = _min_remaining_ratio(threshold)
    estimated_postings = F.pow(2, F.shiftright("rank", RANK_HASH_BITS)) * COUNTING_ODDS
    n_shards = F.ceil(estimated_postings / postings_per_shard)
    probe_shard = F.pmod("family", n_shards)
    # Only postings early in a prefix can be a pair's smaller set; replicate those to every shard.
    is_indexed = F.col("left") >= 2 * min_ratio * F.col("size") - _EPSILON
    target_shards = F.when(is_indexed, F.sequence(F.lit(0), n_shards - 1)).otherwise(
        F.array(probe_shard)
    )
    sharded_df = postings_df.withColumn("piece", F.explode(target_shards)).select(
        (F.col("rank") + F.col("piece")).alias("list"),
        "family",
        "size",
        "left",
        (F.col("piece") == probe_shard).alias("probes"),
    )

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for columns in _rebatch_posting_lists(batches):
            yield from _probe_posting_lists(*columns, min_ratio)

    sorted_df = sharded_df.repartition("list").sortWithinPartitions("list")
    matches_df = map_partitions(
        sorted_df, probe_partition, "a long, b long, sizes long"
    )
    is_candidate = (
        F.count("*")
        >= _PREFIX_MATCH_RATIO * threshold / (1 + threshold) * F.min("sizes") - _EPSILON
    )
    return (
        matches_df.groupBy("a", "b")
        .agg(is_candidate.alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _min_remaining_ratio(threshold: float) -> float:
    """Return the fraction of a pair's combined size that must remain in each set at a match."""
    return (1 - _PREFIX_MATCH_RATIO) * threshold / (1 + threshold)


def _rebatch_posting_lists(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """Yield the columns of sorted batches, rebatched so that no posting list is split."""
    carryover = None
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        if carryover:
            columns = [np.concatenate(chunks) for chunks in zip(carryover, columns)]
        last_list_start = np.searchsorted(columns[0], columns[0][-1])
        carryover = [column[last_list_start:] for column in columns]
        yield [column[:last_list_start] for column in columns]
    if carryover:
        yield carryover


def _probe_posting_lists(
    list_ids: np.ndarray,
    families: np.ndarray,
    sizes: np.ndarray,
    remaining: np.ndarray,
    is_probe: np.ndarray,
    min_ratio: float,
) -> Iterator[Columns]:
    """Yield the family pair and combined set size of each match in complete posting lists."""
    list_ids = np.cumsum(run_start_mask(list_ids))
    is_shared = np.bincount(list_ids)[list_ids] > 1
    list_ids, families, sizes, remaining = (
        column[is_shared].astype(np.int64)
        for column in (list_ids, families, sizes, remaining)
    )
    probe_rows = np.flatnonzero(is_probe[is_shared])
    # The number of remaining shingles bounds the size of a matching set.
    max_match_size = (
        np.floor((remaining + _EPSILON) / min_ratio).astype(np.int64) - sizes
    )

    index = np.flatnonzero(max_match_size >= sizes)
    index = index[np.lexsort((-max_match_size[index], sizes[index], list_ids[index]))]
    keys = (list_ids[index] << 32) + sizes[index]
    is_block_start = run_start_mask(keys)
    block_starts = np.flatnonzero(is_block_start)
    block_keys = keys[is_block_start]
    position_keys = ((np.cumsum(is_block_start) - 1) << 32) - max_match_size[index]

    first_block = np.searchsorted(block_keys, list_ids[probe_rows] << 32)
    size_limit = np.minimum(sizes, max_match_size)[probe_rows].clip(min=0)
    n_blocks = (
        np.searchsorted(block_keys, (list_ids[probe_rows] << 32) + size_limit, "right")
        - first_block
    )
    for batch in slice_by_weight(n_blocks, _PAIRS_PER_BATCH):
        probe = np.repeat(probe_rows[batch], n_blocks[batch])
        block = concat_ranges(first_block[batch], n_blocks[batch])
        starts = block_starts[block]
        n_scanned = (
            np.searchsorted(position_keys, (block << 32) - sizes[probe], "right")
            - starts
        )
        for chunk in slice_by_weight(n_scanned, _PAIRS_PER_BATCH):
            x = np.repeat(probe[chunk], n_scanned[chunk])
            y = index[concat_ranges(starts[chunk], n_scanned[chunk])]
            is_canonical_pair = np.where(
                sizes[x] == sizes[y],
                families[x] > families[y],
                families[x] != families[y],
            )
            x, y = x[is_canonical_pair], y[is_canonical_pair]
            yield *np.sort([families[x], families[y]], axis=0), sizes[x] + sizes[y]
