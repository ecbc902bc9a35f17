"""On-disk token id store that compresses each document separately with a shared dictionary.

Short documents compress poorly on their own, and a multi-document frame does not support random
access. A Zstandard dictionary trained on serialized ids gives small, independent frames. Layout:

``<sha256>.dictionary``  the dictionary, named by its hash
``*.tokens``             frames sorted by ``doc_id``, then one index entry per frame, then a footer
                         with the dictionary hash, the token id width and the index offset
``manifest``             a Parquet table of the token files, written last to commit the store
"""

import hashlib
import struct
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.llm import storage
from claimsift.llm.arrays import to_binary_array, lengths_to_offsets
from claimsift.llm.documents import doc_id, sample_for_training, text_or_empty
from claimsift.llm.tasks import Columns, chunk_batches, map_partitions, slice_by_weight
from claimsift.llm.tokens import ID_TYPE, Encoder
from claimsift.operators.ordering import with_cumulative_aggregates
from claimsift.sources import files

_MAGIC = b"TOKZSTD1"
_FOOTER = struct.Struct("<32sBQQ8s")
_INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_FILE_SCHEMA = "task int, place int, file string, first_doc_id long, last_doc_id long, n_tokens long"

_SAMPLE_CHARACTERS = 2048
_IDS_PER_BATCH = 1 << 20


class CorruptStoreError(ValueError):
    """Raised when a token file has an invalid footer or does not match its dictionary."""


@dataclass(frozen=True)
class CompressionConfig:
    """Compression settings. The dictionary is capped at ``dictionary_bytes`` and trained on prefixes
    of up to ``sample_documents`` documents. Files roll over once they exceed ``file_bytes``.
    """

    level: int = 3
    dictionary_bytes: int = 110 << 10
    sample_documents: int = 1000
    file_bytes: int = 128 << 20


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    compression: CompressionConfig = CompressionConfig(),
) -> None:
    """Tokenize each text in full, append ``end_id`` and write a new store sorted by ``doc_id``.

    Null or empty text encodes to just ``end_id``. Null ids sort first. Rows with duplicate ids
    are all stored, ordered by text hash. Empty input produces a valid, empty store.
    """
    spark = docs.sparkSession
    folder = storage.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds a token store already.")
    texts = docs.select(doc_id(), text_or_empty())
    encoder = Encoder(spark, tokenizer_path, end_id)
    id_width = 2 if encoder.largest_id < 1 << 16 else 4

    def serialize(column: pa.Array) -> list[bytes]:
        ids, offsets = encoder.encode(column)
        return to_binary_array(ids.astype(f"<u{id_width}"), offsets).to_pylist()

    prefixes = texts.select(F.left("text", F.lit(_SAMPLE_CHARACTERS)).alias("text"))
    sample = sample_for_training(prefixes, compression.sample_documents).toArrow()
    dictionary = _train_dictionary(
        serialize(sample["text"].combine_chunks()), compression
    )
    digest = hashlib.sha256(dictionary).digest()
    if not files.exists(spark, _dictionary_path(folder, digest)):
        files.write_bytes(spark, _dictionary_path(folder, digest), dictionary)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        compressor = zstandard.ZstdCompressor(
            level=compression.level,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        documents = (
            (document_id, compressor.compress(ids), len(ids) // id_width)
            for batch in chunk_batches(batches)
            for document_id, ids in zip(
                batch["doc_id"].to_pylist(), serialize(batch["text"])
            )
        )
        partition_id = TaskContext.get().partitionId()
        for file_number, first_doc in enumerate(documents):
            filename = storage.attempt_file_name(partition_id, ".tokens")
            with storage.open_for_writing(f"{folder}/{filename}") as file:
                index = _write_frames(
                    file, chain([first_doc], documents), compression.file_bytes
                )
                _write_index(file, index, digest, id_width)
            doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
            yield [partition_id], [file_number], [filename], doc_ids[:1], doc_ids[
                -1:
            ], [int(index["n_tokens"].sum())]

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    file_stats = storage.stored(
        map_partitions(sorted_texts, write_partition, _FILE_SCHEMA)
    )
    running_totals = with_cumulative_aggregates(
        file_stats, [], ["task", "place"], "n_tokens"
    )
    start = F.coalesce("n_tokens_before", F.lit(0)).alias("start")
    running_totals.select(*file_stats.columns, start).write.parquet(
        f"{folder}/manifest"
    )


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens``,
    ``ids`` (little-endian 32-bit) and ``stored_bytes``, optionally filtered to ``doc_ids``.

    With ``doc_ids``, only the indexes of candidate files and the matching frames are read.
    """
    folder = storage.qualify_path(spark, folder)
    manifest = spark.read.schema(f"{_FILE_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )
    requested_ids = None if doc_ids is None else sorted(doc_ids)
    if requested_ids is not None:
        id_array = F.lit(requested_ids).cast("array<long>")
        first_id = F.col("first_doc_id")
        last_id = F.col("last_doc_id")
        manifest = manifest.filter(
            F.exists(id_array, lambda x: x.between(first_id, last_id))
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(
                    folder, entry["file"], entry["start"], requested_ids
                )

    return map_partitions(
        manifest.select("file", "start").repartition(max(manifest.count(), 1)),
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary, stored_bytes long",
    )


def _train_dictionary(samples: list[bytes], compression: CompressionConfig) -> bytes:
    size = min(compression.dictionary_bytes, sum(map(len, samples)) // 10)
    try:
        trained = zstandard.train_dictionary(
            size, samples, k=64, d=6, level=compression.level
        )
    except zstandard.ZstdError:
        # Not enough training data; fall back to a raw-content dictionary, which can be any bytes.
        return (_MAGIC + b"".join(samples))[: compression.dictionary_bytes]
    return trained.as_bytes()


def _dictionary_path(folder: str, digest: bytes) -> str:
    return f"{folder}/{digest.hex()}.dictionary"


def _write_frames(
    file: pa.NativeFile,
    documents: Iterator[tuple[int | None, bytes, int]],
    target_bytes: int,
) -> np.ndarray:
    """Write frames until they exceed ``target_bytes`` or the input ends, and return their index."""
    entries, offset = [], 0
    for document_id, frame, n_tokens in documents:
        entries.append(
            (document_id or 0, document_id is not None, offset, len(frame), n_tokens)
        )
        offset += file.write(frame)
        if offset > target_bytes:
            break
    return np.array(entries, _INDEX_ENTRY)


def _write_index(
    file: pa.NativeFile, index: np.ndarray, digest: bytes, id_width: int
) -> None:
    file.write(
        index.tobytes()
        + _FOOTER.pack(digest, id_width, file.tell(), len(index), _MAGIC)
    )


def _read_file(
    folder: str, filename: str, start: int, doc_ids: list[int] | None
) -> Iterator[Columns]:
    with storage.open_for_reading(f"{folder}/{filename}") as file:
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise CorruptStoreError(f"{filename} does not end as a token file does.")
        digest, id_width, index_offset, num_entries, _ = _FOOTER.unpack(footer)
        decompressor = _load_decompressor(folder, digest)
        index = np.frombuffer(
            file.read_at(num_entries * _INDEX_ENTRY.itemsize, index_offset),
            _INDEX_ENTRY,
        )
        starts = start + lengths_to_offsets(index["n_tokens"])[:-1]
        if doc_ids is not None:
            is_requested = index["has_id"] & np.isin(index["doc_id"], doc_ids)
            index, starts = index[is_requested], starts[is_requested]
        for chunk in slice_by_weight(index["n_tokens"], _IDS_PER_BATCH):
            entries = index[chunk]
            frames = (
                file.read_at(*span) for span in entries[["size", "offset"]].tolist()
            )
            serialized = [decompressor.decompress(frame) for frame in frames]
            ids = np.frombuffer(b"".join(serialized), f"<u{id_width}").astype(ID_TYPE)
            counts = [len(document) // id_width for document in serialized]
            chunk_doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
            sizes = entries["size"].astype(np.int64)
            yield chunk_doc_ids, starts[chunk], counts, to_binary_array(
                ids, lengths_to_offsets(counts)
            ), sizes


@lru_cache(maxsize=1)
def _load_decompressor(folder: str, digest: bytes) -> zstandard.ZstdDecompressor:
    with storage.open_for_reading(_dictionary_path(folder, digest)) as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).digest() != digest:
        raise CorruptStoreError(
            f"The dictionary in {folder} is not the one that the ids were packed with."
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
