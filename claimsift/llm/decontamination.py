"""Detect benchmark contamination in documents of any length, using only DataFrame functions.

Containment is the fraction of a benchmark item's word shingles that also occur in a document. The
Jaccard similarity of a short item and a long document is near zero regardless of containment, so
fixed-length MinHash signatures cannot detect it. Sketch lengths adapt to the input sizes instead:

* Items are partitioned by size, in powers of two. Each partition has its own bottom-k MinHash
  sketch length, chosen so that any document meeting the threshold must match several hashes.
* A document is only checked against partitions it is large enough to match. Its sketch consists of
  all its hashes up to the maximum hash in those partitions' sketches.

Candidate pairs with enough matches are verified on the actual shingles. There are no false negatives.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.llm.documents import doc_id, prefiltered_join, row_key, exclude_rows
from claimsift.llm.storage import stored
from claimsift.operators.joins import lookup_join

# Sketch length exceeds the number of hashes a matching document may be missing by this much.
_GUARANTEED_SKETCH_MATCHES = 3


@dataclass(frozen=True)
class ContainmentConfig:
    """Settings that decide whether a document contains a benchmark item.

    A document must have at least a ``threshold`` fraction of the item's shingles, each
    ``shingle_words`` words long. Text is lowercased and tokenized into runs of letters and digits,
    so punctuation or markup between words does not prevent a match.
    """

    threshold: float = 0.75
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle have a word."
            )

    def needed(self, num_shingles: Column) -> Column:
        """Return the minimum overlap required to match an item with ``num_shingles`` shingles."""
        fraction = Fraction(self.threshold).limit_denominator(10**6)
        return F.ceil(
            num_shingles.cast("long") * fraction.numerator / fraction.denominator
        )

    def shingles(self) -> Column:
        """Return the distinct shingles of the ``words`` column as strings."""
        starts = F.sequence(F.lit(1), F.size("words") - self.shingle_words + 1)
        shingle_strings = F.transform(
            starts,
            lambda start: F.concat_ws(" ", F.slice("words", start, self.shingle_words)),
        )
        return F.array_distinct(shingle_strings)

    def with_words(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with tokenized ``words`` and drop rows too short to form a shingle."""
        words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        # Use explode: with a plain projection, filter pushdown would tokenize the text twice.
        tokenized_df = df.withColumn("words", F.explode(F.array(words))).drop("text")
        return tokenized_df.filter(F.size("words") >= self.shingle_words)

    def with_hashes(self, df: DataFrame) -> DataFrame:
        """Explode ``words`` into one row per shingle, with the shingle's ``hash``."""
        starts = F.sequence(F.lit(0), F.size("words") - self.shingle_words)
        shingle = (
            F.col("words")[F.col("at") + offset] for offset in range(self.shingle_words)
        )
        exploded_df = df.withColumn("at", F.explode(starts))
        return exploded_df.withColumn("hash", F.xxhash64(*shingle)).drop("at", "words")


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Find all (document, benchmark item) pairs where the document contains the item.

    ``items_df`` must have ``item_id`` and ``text``. The result has ``row``, ``doc_id``, ``item_id``,
    ``n_shingles`` (the item's shingle count), ``n_shared`` and ``containment``.

    Texts that are null, empty or shorter than a shingle never match. Duplicate rows in either input
    produce a single pair, and IDs may be null. An empty input produces no pairs.
    """
    texts_df = docs_df.select(row_key(), doc_id(), "text")
    keyed_items_df = items_df.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", "text"
    ).distinct()
    items_df = stored(
        config.with_words(keyed_items_df).withColumn("shingles", config.shingles())
    )
    sketches_df = stored(_build_sketches(items_df, config))
    candidates_df = stored(
        _find_candidate_pairs(texts_df.drop("doc_id"), sketches_df, config)
    )

    candidate_docs_df = prefiltered_join(
        texts_df, stored(candidates_df.select("row").distinct()), "row", "semi"
    )
    # Group items so each document is shingled only once. Its length bounds the number of items.
    candidate_items_df = lookup_join(
        candidates_df, items_df.select("item", "item_id", "shingles"), ["item"]
    )
    items_by_doc_df = candidate_items_df.groupBy("row").agg(
        F.collect_list(F.struct("item_id", "shingles")).alias("sought")
    )
    overlap_df = config.with_words(
        candidate_docs_df.join(items_by_doc_df, "row")
    ).withColumn(
        "present", F.array_intersect(config.shingles(), F.flatten("sought.shingles"))
    )
    pairs_df = overlap_df.select("row", "doc_id", "present", F.inline("sought")).select(
        "row",
        "doc_id",
        "item_id",
        F.size("shingles").cast("long").alias("n_shingles"),
        F.size(F.array_intersect("shingles", "present")).cast("long").alias("n_shared"),
    )
    verified_df = pairs_df.distinct().filter(
        F.col("n_shared") >= config.needed(F.col("n_shingles"))
    )
    return verified_df.withColumn(
        "containment", F.col("n_shared") / F.col("n_shingles")
    )


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: ContainmentConfig = ContainmentConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    contaminated_df = find_contamination(docs_df, items_df, config)
    return exclude_rows(docs_df, stored(contaminated_df.select("row")))


def _build_sketches(items_df: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Return one row per ``hash`` in each item's sketch, with the item's ``partition``, its minimum
    shingle overlap (``needed``) and the number of sketch ``matches`` that overlap guarantees.
    """
    hashed_df = config.with_hashes(items_df.select("item", "words"))
    hash_sets_df = hashed_df.groupBy("item").agg(
        F.sort_array(F.collect_set("hash")).alias("hashes")
    )
    size = F.size("hashes")
    partition = F.ceil(F.log2(size))
    max_size = F.greatest(F.pow(2, partition), size)
    sketch_length = F.least(
        size, max_size - config.needed(max_size) + _GUARANTEED_SKETCH_MATCHES
    ).cast("int")
    return hash_sets_df.select(
        "item",
        partition.alias("partition"),
        config.needed(size).alias("needed"),
        (sketch_length - size + config.needed(size)).alias("matches"),
        F.explode(F.slice("hashes", 1, sketch_length)).alias("hash"),
    )


def _find_candidate_pairs(
    texts_df: DataFrame, sketches_df: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Return the (``row``, ``item``) pairs whose sketches share enough hashes."""
    # Safe to collect: sizes double between partitions, so there are at most 32 of them.
    partition_stats = (
        sketches_df.groupBy("partition").agg(F.min("needed"), F.max("hash")).collect()
    )
    size = F.size("words") - config.shingle_words + 1
    hash_limits = [
        F.when(size >= min_overlap, F.lit(max_hash))
        for _, min_overlap, max_hash in partition_stats
    ]
    tokenized_df = config.with_words(texts_df).withColumns(
        {
            "size": size,
            "ceiling": F.array_max(F.array(*hash_limits).cast("array<long>")),
        }
    )
    doc_sketches_df = (
        config.with_hashes(tokenized_df).filter("hash <= ceiling").drop("ceiling")
    )
    # Salt the join to handle skew: a common benchmark phrase may occur in many documents.
    matched_df = prefiltered_join(
        doc_sketches_df, sketches_df, "hash", salted=True
    ).filter("size >= needed")
    match_counts_df = matched_df.groupBy("row", "item", "matches").agg(
        F.count_distinct("hash").alias("found")
    )
    return match_counts_df.filter("found >= matches").select("row", "item")
