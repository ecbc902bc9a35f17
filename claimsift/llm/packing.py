"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost (the sum of its pieces'
squared lengths). Pieces are placed longest first. Among the sequences that satisfy all three
limits, each piece goes to the tightest fit by weighted norm or dot product (Panigrahy,
Talwar, Uyeda and Wieder, 2011).

Pieces are hash-partitioned into fixed-size pools that are packed independently. Each pool has the
same length distribution as the corpus, so the overhead is about one sequence per pool.
"""

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_run_ids,
)
from claimsift.llm.documents import doc_id, text_or_empty
from claimsift.llm.tasks import Columns, map_groups, map_texts
from claimsift.llm.tokens import Encoder

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

# Only used to estimate the number of pools before tokenization.
_BYTES_PER_TOKEN = 3

# Exponential decay rate of a capacity's weight as its demand drops relative to the scarcest one.
_SCARCITY = 20


@dataclass(frozen=True)
class BestFitConfig:
    """Sequence capacity limits and the heuristic for choosing among candidate sequences.

    ``attention`` limits the sum of squared lengths, by default to that of one full-length piece.
    ``norm`` minimizes the weighted squared capacity remaining after placement, and ``dot``
    minimizes the weighted dot product of demand and free capacity. If ``weights`` for tokens,
    documents and attention are omitted, each capacity is weighted by its scarcity.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    rule: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] | None = None

    def __post_init__(self):
        if self.capacity.min() < 1 or self.rule not in ("norm", "dot"):
            raise ValueError(
                "Capacities must be positive, and the rule 'norm' or 'dot'."
            )

    @property
    def capacity(self) -> np.ndarray:
        """The token, document and attention capacities of an empty sequence."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention])

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in tokens, that satisfies every capacity limit."""
        return min(self.tokens, math.isqrt(self.capacity[2]))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's sequence id and offset. ``lengths`` must be sorted descending."""
        capacity = self.capacity
        demands = np.stack([lengths, np.ones_like(lengths), lengths**2]).astype(float)
        weights = (
            self._weights(demands[:, lengths < self.longest_piece])
            / capacity
            / capacity
        )
        free = np.repeat(capacity[:, None], len(lengths), axis=1).astype(float)
        sequence_ids = np.arange(len(lengths))
        offsets = np.zeros(len(lengths), np.int64)

        # Pieces longer than half the token limit cannot share a sequence, so each opens a new one.
        n_open = np.count_nonzero(2 * lengths > self.tokens)
        free[:, :n_open] -= demands[:, :n_open]
        for piece in range(n_open, len(lengths)):
            demand = demands[:, piece]
            candidates = np.flatnonzero(
                (free[:, :n_open] >= demand[:, None]).all(axis=0)
            )
            if len(candidates):
                candidate_free = free.take(candidates, axis=1)
                best = candidates[self._slack(candidate_free, demand, weights).argmin()]
            else:
                best, n_open = n_open, n_open + 1
            sequence_ids[piece], offsets[piece] = best, self.tokens - free[0, best]
            free[:, best] -= demand
        return sequence_ids, offsets

    def _weights(self, demands: np.ndarray) -> np.ndarray:
        if self.weights:
            return np.array(self.weights, float)
        load = demands.sum(axis=1) / self.capacity
        return np.exp(_SCARCITY * (load / (load.max() or 1) - 1))

    def _slack(
        self, free: np.ndarray, demand: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        if self.rule == "dot":
            return (weights * demand) @ free
        return weights @ np.square(free - demand[:, None])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 0,
    fit: BestFitConfig = BestFitConfig(),
    pool_pieces: int = 8192,
) -> DataFrame:
    """Return one row per document piece, with its assigned sequence and offset.

    Each document is tokenized and terminated with ``end_id``. Only documents too long for a
    sequence are split, into full-length pieces and a remainder. The columns are ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, ``ids``
    (little-endian 32-bit), ``sequence_id`` and ``offset``. About ``pool_pieces`` pieces are packed
    together, which bounds memory per task.

    Null or empty text encodes to just ``end_id``. Every row is packed, including duplicates and
    rows with a null id. Equal-length pieces are placed in id order, and ties between sequences go
    to the one opened first. Empty input returns an empty DataFrame.
    """
    texts = docs.select(doc_id(), text_or_empty())
    encoder = Encoder(docs.sparkSession, tokenizer_path, end_id)
    estimated_pieces = 1 + F.floor(
        F.octet_length("text") / (_BYTES_PER_TOKEN * fit.longest_piece)
    )
    n_pools = math.ceil(
        (texts.agg(F.sum(estimated_pieces)).first()[0] or 1) / pool_pieces
    )

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        return _split_documents(
            batch["doc_id"], *encoder.encode(batch["text"]), fit.longest_piece
        )

    def pack_pool(pool: pa.Table) -> Columns:
        tiebreakers = [(name, "ascending") for name in ("doc_id", "piece", "ids")]
        order = pc.sort_indices(
            pool, [("length", "descending"), *tiebreakers]
        ).to_numpy()
        placements = np.array(fit.place(pool["length"].to_numpy()[order]))
        # Reorder the placements to match the pool's rows, to avoid copying all its token ids.
        sequence_ids, offsets = placements[:, order.argsort()]
        return (
            *pool.columns[:5],
            sequence_ids * n_pools + pool["pool"][0].as_py(),
            offsets,
        )

    # Partition by content hash so that a piece goes to the same pool when its task is retried.
    piece_hash = F.xxhash64("doc_id", "piece", F.crc32("ids"), "repeat")
    pieces = map_texts(texts, tokenize_and_split, f"{_PIECE_SCHEMA}, repeat long")
    pooled_pieces = pieces.withColumn("pool", F.pmod(piece_hash, F.lit(n_pools))).drop(
        "repeat"
    )
    return map_groups(
        pooled_pieces,
        ["pool"],
        pack_pool,
        f"{_PIECE_SCHEMA}, sequence_id long, offset long",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, the concatenated ``ids``, and the pieces'
    ``doc_ids`` and ``lengths``, which a trainer uses to build the attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _split_documents(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, max_length: int
) -> Columns:
    """Split documents into pieces of at most ``max_length`` tokens. The last column counts earlier
    rows with the same id, and acts as a salt that spreads heavily duplicated rows across pools.
    """
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = lengths_to_run_ids(piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    starts = piece_indices * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    doc_keys = doc_ids.fill_null(0).to_pandas()
    salts = doc_keys.groupby(doc_keys).cumcount().to_numpy()
    pieces = to_binary_array(token_ids, lengths_to_offsets(lengths))
    return (
        doc_ids.take(doc_indices),
        piece_indices,
        starts,
        lengths,
        pieces,
        salts[doc_indices],
    )
