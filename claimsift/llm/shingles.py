"""Word shingling, and a global shingle ordering that puts frequent shingles last."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm.arrays import sorted_distinct
from claimsift.llm.tasks import Columns, map_texts
from claimsift.llm.words import mix64, split_words, window_hashes

# A shingle's rank holds this many hash bits, with its frequency bucket in the bits above them.
RANK_HASH_BITS = 56

# Each shingle occurrence is sampled for counting with probability 1 / COUNTING_ODDS.
COUNTING_ODDS = 32


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's word shingles, with A-Z lowercased.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = split_words(texts, fold_case=True)
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, shingle_size)
    bounds = words.bounds.tolist()
    return [
        (
            sorted_distinct(shingle_hashes[start : stop - shingle_size + 1])
            if stop - start >= shingle_size
            else window_hashes(word_hashes[start:stop], max(stop - start, 1))
        )
        for start, stop in zip(bounds, bounds[1:])
    ]


class ShingleFrequencyOrder:
    """A total ordering of shingles by log frequency, then by hash.

    Any ordering gives the same join result; this one keeps boilerplate out of the index. Counts can
    therefore be approximate, and the frequency buckets share a hash table of ``n_slots`` bytes,
    which bounds the data collected and broadcast.
    """

    def __init__(self, texts_df: DataFrame, shingle_size: int, n_slots: int):
        def sample_shingles(batch: pa.RecordBatch) -> Columns:
            words = split_words(batch["text"], fold_case=True)
            shingles = window_hashes(words.hashes(), shingle_size)
            row_ids = np.repeat(batch["row"].to_numpy().view(np.uint64), words.counts)
            is_sampled = (
                mix64(shingles ^ row_ids[: len(shingles)]) < (1 << 64) // COUNTING_ODDS
            )
            return [
                (shingles[is_sampled] >> np.uint64(64 - RANK_HASH_BITS)).view(np.int64)
            ]

        counts_df = (
            map_texts(texts_df, sample_shingles, "shingle long")
            .groupBy("shingle")
            .count()
        )
        slot_col = (F.col("shingle") % n_slots).cast("int").alias("slot")
        bucket_col = F.floor(F.log2(F.max("count"))).cast("byte").alias("level")
        frequent_slots = (
            counts_df.filter("count > 1").groupBy(slot_col).agg(bucket_col).toArrow()
        )
        buckets = np.zeros(n_slots, np.uint8)
        buckets[frequent_slots["slot"].to_numpy()] = frequent_slots["level"].to_numpy()
        self._classes = texts_df.sparkSession.sparkContext.broadcast(buckets)

    def ranks(self, shingles: np.ndarray) -> np.ndarray:
        """Return each shingle's integer sort key in this ordering."""
        buckets = self._classes.value
        hashes = (shingles >> np.uint64(64 - RANK_HASH_BITS)).view(np.int64)
        return (
            buckets[hashes % len(buckets)].astype(np.int64) << RANK_HASH_BITS | hashes
        )
