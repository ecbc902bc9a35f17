"""Numeric rows summed by 64-bit hash in Spark and stored as sorted arrays that workers memory-map.

The high bits of a hash select a shard (one file), and the next bits select a bucket within it. Each
file holds four arrays: bucket offsets, sorted hash remainders, a dictionary code for each hash, and
the dictionary of distinct rows of sums. Counts are so repetitive that dictionary encoding reduces
an entry to about six bytes.
"""

import io
import math
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from claimsift.llm import storage
from claimsift.llm.arrays import lengths_to_offsets, run_start_mask
from claimsift.llm.tasks import Columns, map_groups, map_texts

_BUCKET_ENTRIES = 8
_ALIGNMENT = 64
_CHUNK_BYTES = 4 << 20

# Round sums to this many decimals so that they do not depend on summation order.
_DECIMALS = 4


class Shard(NamedTuple):
    """The arrays stored in one shard file."""

    directory: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    rows: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``hashes`` (with shard bits removed) and return a match mask and the matched rows."""
        bucket_bits = (len(self.directory) - 1).bit_length() - 1
        buckets, remainders = _split_hash_bits(
            hashes, bucket_bits, self.remainders.dtype
        )
        pos, end = (
            self.directory[buckets + offset].astype(np.int64) for offset in (0, 1)
        )
        # Vectorized binary search across all buckets.
        for power in reversed(range(int((end - pos).max()).bit_length())):
            next_pos = np.minimum(pos + (1 << power), end)
            pos = np.where(self.remainders[next_pos - 1] < remainders, next_pos, pos)
        found = (pos < end) & (self.remainders.take(pos, mode="clip") == remainders)
        return found, self.rows[self.codes[pos[found]]]


@dataclass(frozen=True)
class HashTable:
    """A sharded on-disk table with ``width`` values per hash. None in ``files`` is an empty shard."""

    folder: str
    files: list[str | None]
    width: int
    _mapped: dict[str, Shard] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __reduce__(self) -> tuple:
        """Pickle only the file metadata, so memory-mapped shards are not sent to tasks."""
        return HashTable, (self.folder, self.files, self.width)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the row for each hash, or zeros if missing. Only accessed pages are loaded."""
        order = np.argsort(hashes)
        offsets, local_hashes = _split_by_shard(hashes[order], len(self.files))
        rows = np.zeros((len(hashes), self.width))
        for file_name, start, stop in zip(self.files, offsets, offsets[1:]):
            if file_name and start < stop:
                if file_name not in self._mapped:
                    self._mapped[file_name] = _mmap_shard(self.folder, file_name)
                found, values = self._mapped[file_name].find(local_hashes[start:stop])
                rows[order[start:stop][found]] = values
        return rows


def sum_by_hash(
    texts_df: DataFrame,
    extract_terms: Callable[[pa.Array], tuple[np.ndarray, list[np.ndarray]]],
    width: int,
    output_dir: str,
    num_shards: int,
    summarize: Callable[[np.ndarray], list[float]],
    store_full_hashes: bool = False,
) -> tuple[HashTable, np.ndarray]:
    """Sum the ``width`` value columns from ``extract_terms`` by hash across ``texts_df``.

    Return the hash table and the total of ``summarize`` applied to each shard's columns.
    ``num_shards`` must be a power of two. Map-side aggregation keeps frequent hashes from skewing the
    shuffle. Without ``store_full_hashes``, about two lookups in a billion hit a hash collision.
    """

    def pre_aggregate(batch: pa.RecordBatch) -> Columns:
        hashes, sums = _reduce_by_hash(*extract_terms(batch["text"]))
        offsets, local_hashes = _split_by_shard(hashes, num_shards)
        nonempty_shards = np.flatnonzero(np.diff(offsets))
        parts = (
            slice(offsets[shard_id], offsets[shard_id + 1])
            for shard_id in nonempty_shards
        )
        compressor = zstandard.ZstdCompressor(level=1)
        return nonempty_shards, [
            compressor.compress(_encode_block(local_hashes[part], sums[:, part]))
            for part in parts
        ]

    def merge_and_write_shard(blocks: pa.Table) -> Columns:
        parts = (
            _decode_block(zstandard.decompress(block.as_py()), width)
            for block in blocks["block"]
        )
        hashes, sums = _reduce_by_hash(
            *(np.concatenate(arrays, axis=-1) for arrays in zip(*parts))
        )
        shard_id = blocks["shard"][0].as_py()
        file_name = storage.attempt_file_name(shard_id, ".hashes")
        _write_shard(
            f"{output_dir}/{file_name}",
            _build_shard(hashes, sums.round(_DECIMALS), store_full_hashes),
        )
        return [shard_id], [file_name], [summarize(sums)]

    blocks_df = map_texts(
        texts_df, pre_aggregate, "shard int, block binary", _CHUNK_BYTES
    )
    manifest_df = map_groups(
        blocks_df,
        ["shard"],
        merge_and_write_shard,
        "shard int, name string, summary array<double>",
    )
    manifest = storage.stored(manifest_df).collect()
    file_names = {row.shard: row.name for row in manifest}
    table = HashTable(
        output_dir, [file_names.get(shard_id) for shard_id in range(num_shards)], width
    )
    return table, np.sum(
        [summarize(np.empty((width, 0))), *(row.summary for row in manifest)], axis=0
    )


def _reduce_by_hash(
    hashes: np.ndarray, columns: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the per-hash sum of each column."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    group_starts = np.flatnonzero(run_start_mask(hashes))
    sums = np.empty((len(columns), len(group_starts)))
    for column, column_sums in zip(columns, sums):
        np.add.reduceat(column[order], group_starts, out=column_sums)
    return hashes[group_starts], sums


def _split_by_shard(
    sorted_hashes: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard offsets into ``sorted_hashes`` and the hashes with shard bits removed."""
    shard_ids, local_hashes = _split_hash_bits(
        sorted_hashes, num_shards.bit_length() - 1, sorted_hashes.dtype
    )
    return np.searchsorted(shard_ids, np.arange(num_shards + 1)), local_hashes


def _split_hash_bits(
    hashes: np.ndarray, prefix_bits: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Split each hash into its top ``prefix_bits`` and as many following bits as fit in ``dtype``."""
    remainders = (hashes << np.uint64(prefix_bits)) >> np.uint64(
        64 - 8 * dtype.itemsize
    )
    return (hashes >> np.uint64(64 - prefix_bits)).view(np.int64), remainders.astype(
        dtype, copy=False
    )


def _encode_block(hashes: np.ndarray, sums: np.ndarray) -> bytes:
    """Delta-encode and byte-shuffle sorted hashes for better compression, then append the sums."""
    deltas = np.diff(hashes, prepend=np.uint64(0))
    return deltas.view(np.uint8).reshape(-1, 8).T.tobytes() + sums.T.tobytes()


def _decode_block(block: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    hash_nbytes = len(block) // (1 + width)
    deltas = (
        np.frombuffer(block, np.uint8, hash_nbytes)
        .reshape(8, -1)
        .T.copy()
        .view(np.uint64)
    )
    return (
        np.cumsum(deltas),
        np.frombuffer(block, offset=hash_nbytes).reshape(-1, width).T,
    )


def _build_shard(
    hashes: np.ndarray, sums: np.ndarray, store_full_hashes: bool
) -> Shard:
    bucket_bits = math.ceil(math.log2(max(len(hashes) / _BUCKET_ENTRIES, 1)))
    buckets, remainders = _split_hash_bits(
        hashes, bucket_bits, np.dtype(np.uint64 if store_full_hashes else np.uint32)
    )
    bucket_offsets = lengths_to_offsets(
        np.bincount(buckets, minlength=1 << bucket_bits)
    ).astype(np.uint32)
    codes = np.zeros(len(hashes), np.int64)
    for column in sums:
        column_codes, unique_values = pd.factorize(column)
        codes, unique_codes = pd.factorize(codes * len(unique_values) + column_codes)
    unique_row_indices = np.empty(len(unique_codes), np.int64)
    unique_row_indices[codes] = np.arange(len(codes))
    downcast_codes = codes.astype(np.min_scalar_type(len(unique_codes) - 1))
    return Shard(bucket_offsets, remainders, downcast_codes, sums.T[unique_row_indices])


def _write_shard(path: str, shard: Shard) -> None:
    with storage.open_for_writing(path) as file:
        for array in shard:
            buffer = io.BytesIO()
            np.save(buffer, np.ascontiguousarray(array))
            file.write(buffer.getvalue() + bytes(-buffer.tell() % _ALIGNMENT))


def _mmap_shard(table_dir: str, file_name: str) -> Shard:
    """Memory-map a shard directly from mounted storage, falling back to its ``SparkFiles`` copy."""
    path = storage.mounted_path(f"{table_dir}/{file_name}") or SparkFiles.get(file_name)
    arrays = []
    with pa.memory_map(path) as file:
        for _ in Shard._fields:
            np.lib.format.read_magic(file)
            shape, _, dtype = np.lib.format.read_array_header_1_0(file)
            nbytes = math.prod(shape) * dtype.itemsize
            buffer = file.read_buffer(nbytes + -nbytes % _ALIGNMENT)
            arrays.append(np.frombuffer(buffer, dtype, math.prod(shape)).reshape(shape))
    return Shard(*arrays)
