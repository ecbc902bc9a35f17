"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), without pruning.

Each order is a ``HashTable`` built in one pass over the training texts, highest order first. An
n-gram's row stores its number of occurrences. Below the highest order, it also stores:

* its continuation count: the number of distinct words that precede it,
* the total count and total discount of the longer n-grams that have it as their context.

These are sums over *distinct* longer n-grams. Each of the ``c`` occurrences of a longer n-gram adds
``1 / c`` of its term, with ``c`` looked up in the next higher order, so words are never shuffled.

A model is about twice the size of its training text in Parquet. Scoring requires no shuffle.
"""

import json
import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.llm import storage
from claimsift.llm.documents import doc_id
from claimsift.llm.hash_tables import HashTable, sum_by_hash
from claimsift.llm.tasks import Columns, map_texts
from claimsift.llm.words import combine_hashes, mix64, split_words
from claimsift.sources import files

_START, _END = mix64(np.array([1, 2], np.uint64))
_OCCURRENCES, _COUNT, _CONTEXT_TOTAL, _CONTEXT_DISCOUNTED = range(4)

# Fallback discounts for counts of 0, 1, 2 and 3+, when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = [0, 0.5, 1, 1.5]

# Maximum input text per shard, since each shard is built in memory by a single task.
_SHARD_TEXT_BYTES = 8 << 20


class NgramOrder(NamedTuple):
    """The n-gram table for one order, with its discounts for counts of 0, 1, 2 and 3+."""

    table: HashTable
    discounts: list[float]

    def discount(self, counts: np.ndarray) -> np.ndarray:
        """Return the discount to subtract from each count."""
        return np.take(self.discounts, np.minimum(counts, 3).astype(np.int64))


@dataclass(frozen=True)
class KneserNey:
    """A Kneser-Ney model whose tables are stored in a directory readable by all executors.

    Text is tokenized on ASCII whitespace with A-Z lowercased, padded with start tokens and
    terminated with an end token. All out-of-vocabulary words share one extra vocabulary entry.
    """

    orders: list[NgramOrder]
    vocabulary: int
    tokens: int
    unigram_total: float
    unigram_discounted: float

    @classmethod
    def train(cls, docs: DataFrame, model_dir: str, order: int = 3) -> Self:
        """Count all n-grams and save the model to a new directory, writing ``model.json`` last.

        Null or empty text yields only the end token, and duplicate rows are all counted. If the
        input is empty, every token is out of vocabulary and has probability 1.
        """
        if order < 1:
            raise ValueError("A model has at least the order 1.")
        spark = docs.sparkSession
        texts = docs.select("text")
        model_dir = storage.qualify_path(spark, model_dir)
        files.make_dirs(spark, model_dir)
        text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        min_shards = max(
            text_bytes / _SHARD_TEXT_BYTES, spark.sparkContext.defaultParallelism
        )
        orders: list[NgramOrder] = []
        for length in range(order, 0, -1):
            higher_order = orders[0] if orders else None
            table, summary = _count_ngrams(
                texts,
                length,
                higher_order,
                model_dir,
                1 << math.ceil(math.log2(min_shards)),
            )
            _distribute_to_executors(spark, table)
            occurrences, total, n_distinct, *count_freqs = summary.tolist()
            orders.insert(0, NgramOrder(table, _estimate_discounts(count_freqs)))
        histogram = [0, *count_freqs[:2], n_distinct - count_freqs[0] - count_freqs[1]]
        stats = (
            int(n_distinct),
            int(occurrences),
            total,
            float(np.dot(histogram, orders[0].discounts)),
        )
        tables = [(table.files, table.width, discounts) for table, discounts in orders]
        files.write_text(spark, f"{model_dir}/model.json", json.dumps([tables, *stats]))
        return cls(orders, *stats)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the model that ``train`` saved to ``model_dir``."""
        model_dir = storage.qualify_path(spark, model_dir)
        tables, *stats = json.loads(files.read_text(spark, f"{model_dir}/model.json"))
        orders = [
            NgramOrder(HashTable(model_dir, *table), discounts)
            for *table, discounts in tables
        ]
        for order in orders:
            _distribute_to_executors(spark, order.table)
        return cls(orders, *stats)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
        ``base_score`` (add-one smoothed unigram log10 probability), ``score`` (model log10
        probability) and ``perplexity``.

        Null or empty text yields only the end token. IDs may be null or duplicated.
        """

        def score_batch(batch: pa.RecordBatch) -> Columns:
            return batch["doc_id"], *self._score_texts(batch["text"])

        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        scored_df = map_texts(docs.select(doc_id(), "text"), score_batch, schema)
        return scored_df.withColumn(
            "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
        )

    def _score_texts(self, texts: pa.Array) -> Columns:
        ngrams, starts = _hash_ngrams(texts, len(self.orders))
        probability = np.full(len(ngrams[0]), 1 / (self.vocabulary + 1))
        total = self.unigram_total
        discount_mass = self.unigram_discounted
        for length, order in enumerate(self.orders, 1):
            rows = order.table.lookup(ngrams[length - 1])
            counts = _adjusted_counts(rows.T)
            numerator = counts - order.discount(counts) + discount_mass * probability
            # Back off to the lower-order probability for unseen contexts.
            np.divide(numerator, total, out=probability, where=total > 0)
            if length == 1:
                unigram_counts = rows[:, _OCCURRENCES]
            if length < len(self.orders):
                total, discount_mass = np.roll(rows[:, _CONTEXT_TOTAL:], 1, axis=0).T
        base_scores = np.log10(
            (unigram_counts + 1) / (self.tokens + self.vocabulary + 1)
        )
        terms = (
            np.ones(len(unigram_counts), int),
            (unigram_counts > 0).astype(int),
            base_scores,
            np.log10(probability),
        )
        for term in terms:
            term[starts] = 0
        return [np.add.reduceat(term, starts) for term in terms]


def _hash_ngrams(
    texts: pa.Array, max_order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return per-order hashes of the n-gram ending at each token, and each text's start offset.

    The first position of each text holds the start token, which is only used as context.
    """
    words = split_words(texts, fold_case=True)
    offsets = words.bounds + 2 * np.arange(len(words.bounds))
    starts, ends = offsets[:-1], offsets[1:] - 1
    tokens = np.empty(offsets[-1], np.uint64)
    is_word = np.ones(offsets[-1], bool)
    is_word[starts] = is_word[ends] = False
    tokens[is_word], tokens[starts], tokens[ends] = words.hashes(), _START, _END
    ngrams = [tokens]
    while len(ngrams) < max_order:
        contexts = np.roll(ngrams[-1], 1)
        contexts[starts] = ngrams[-1][starts]
        ngrams.append(combine_hashes(contexts, tokens))
    return ngrams, starts


def _count_ngrams(
    texts: DataFrame,
    length: int,
    higher_order: NgramOrder | None,
    model_dir: str,
    n_shards: int,
) -> tuple[HashTable, np.ndarray]:
    """Build the table for one order and return it with its ``_summarize_counts`` totals."""

    def compute_terms(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
        ngrams, starts = _hash_ngrams(column, length + bool(higher_order))
        occurrences = np.ones(len(ngrams[0]))
        occurrences[starts] = 0
        if not higher_order:
            return ngrams[-1], [occurrences]
        higher_stats = higher_order.table.lookup(ngrams[-1]).T
        weights = occurrences / np.maximum(higher_stats[_OCCURRENCES], 1)
        counts = _adjusted_counts(higher_stats)
        context_terms = [
            np.roll(weights * term, -1)
            for term in (counts, higher_order.discount(counts))
        ]
        return ngrams[-2], [occurrences, weights, *context_terms]

    return sum_by_hash(
        texts,
        compute_terms,
        4 if higher_order else 1,
        model_dir,
        n_shards,
        _summarize_counts,
        length == 1,
    )


def _adjusted_counts(columns: np.ndarray) -> np.ndarray:
    """Return continuation counts, or raw occurrence counts for the highest order."""
    return np.rint(columns[_COUNT if len(columns) > 1 else _OCCURRENCES])


def _summarize_counts(columns: np.ndarray) -> list[float]:
    """Return total occurrences, total adjusted count, distinct n-grams and counts-of-counts 1-4."""
    counts = _adjusted_counts(columns)
    count_freqs = [np.count_nonzero(counts == count) for count in (1, 2, 3, 4)]
    return [
        float(x)
        for x in (
            columns[_OCCURRENCES].sum(),
            counts.sum(),
            np.count_nonzero(counts),
            *count_freqs,
        )
    ]


def _estimate_discounts(count_freqs: list[float]) -> list[float]:
    """Estimate discounts to four decimal places from the number of n-grams with counts 1 to 4."""
    if not all(count_freqs):
        return _DEFAULT_DISCOUNTS
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    discounts = [
        round(
            count - (count + 1) * scale * count_freqs[count] / count_freqs[count - 1], 4
        )
        for count in (1, 2, 3)
    ]
    return [0, *discounts] if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _distribute_to_executors(spark: SparkSession, table: HashTable) -> None:
    """Copy remote table files to each executor, since remote storage cannot be memory-mapped."""
    if not storage.mounted_path(table.folder):
        for name in filter(None, table.files):
            spark.sparkContext.addFile(f"{table.folder}/{name}")
