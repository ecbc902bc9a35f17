"""Test that token IDs match the tokenizer's output after packing and compressed storage."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from claimsift.llm import tokens
from claimsift.llm.packing import BestFitConfig, assemble_sequences, pack_documents
from claimsift.llm.token_store import (
    CompressionConfig,
    read_token_store,
    write_token_store,
)
from claimsift.llm.tokens import ID_TYPE, Encoder, resolve_tokenizer_path
from tests.comparing import collect_rows
from tests.llm.corpora import (
    documents,
    encode_text,
    inject_task_failures,
    make_edge_case_rows,
    make_prose,
)


def unpacked(ids):
    return tuple(np.frombuffer(ids, ID_TYPE).tolist())


def reference_best_fit(config, lengths):
    """Run vector best-fit bin packing using a linear scan over the sequences."""
    capacity = config.capacity.tolist()
    remaining = []
    assignments = []
    for length in lengths:
        demand = length, 1, length**2

        def slack(sequence_id):
            terms = zip(config.weights, remaining[sequence_id], demand, capacity)
            if config.rule == "dot":
                return sum(
                    weight * free * used / limit**2
                    for weight, free, used, limit in terms
                )
            return sum(
                weight * ((free - used) / limit) ** 2
                for weight, free, used, limit in terms
            )

        candidates = [
            i for i, free in enumerate(remaining) if min(np.subtract(free, demand)) >= 0
        ]
        if not candidates:
            candidates = [len(remaining)]
            remaining.append(capacity)
        assignments.append(min(candidates, key=slack))
        remaining[assignments[-1]] = np.subtract(
            remaining[assignments[-1]], demand
        ).tolist()
    return assignments


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(spark, name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_IDS", 3000)
    encoder = Encoder(spark, resolve_tokenizer_path(name), 7)
    rng = random.Random(0)
    fragments = [
        *" \n\t\r\x0b\x0c\x00\x1c\x85  ́'.!1éΣİ語\U0001f600",
        "s",
        "ll",
        "Ab",
        "<|endoftext|>",
    ]
    for _ in range(6):
        texts = [
            None,
            *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(150)),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encode_text(text, 7, resolve_tokenizer_path(name)) for text in texts
        ]
        assert [tuple(part) for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_matches_reference_and_respects_all_capacities(rule):
    config = BestFitConfig(
        tokens=128, documents=4, attention=8192, rule=rule, weights=(1, 0.5, 2)
    )
    lengths = -np.sort(
        -np.random.default_rng(0).integers(1, config.longest_piece + 1, 300)
    )
    sequence_ids, _ = config.place(lengths)
    assert sequence_ids.tolist() == reference_best_fit(config, lengths.tolist())
    max_usage = [
        np.bincount(sequence_ids, demand).max()
        for demand in (lengths, None, lengths**2)
    ]
    assert max_usage[:2] == [128, 4] and 8000 < max_usage[2] <= 8192


def test_sequence_count_is_within_one_percent_of_optimal():
    lengths = np.random.default_rng(0).lognormal(6.4, 0.9, 4000).astype(int) % 2048 + 1
    sequence_ids, _ = BestFitConfig().place(-np.sort(-lengths))
    assert sequence_ids.max() + 1 <= 1.01 * lengths.sum() / 2048


def test_packing_preserves_tokens_and_fills_sequences_without_gaps(spark):
    boundary_rows = [(1, "a " * 255), (2, "a " * 256), (3, "a " * 511)]
    rows = (
        boundary_rows
        + [(doc_id, make_prose(doc_id % 90, doc_id)) for doc_id in range(10, 300)]
        + make_edge_case_rows()
    )
    packed_df = pack_documents(
        documents(spark, rows), resolve_tokenizer_path(), 0, BestFitConfig(256), 200
    ).cache()
    expected = Counter()
    for doc_id, text in rows:
        ids = encode_text(text, 0)
        expected.update(
            (doc_id, pos // 256, pos, ids[pos : pos + 256])
            for pos in range(0, len(ids), 256)
        )
    pieces = collect_rows(packed_df, "doc_id", "piece", "start", "ids")
    assert Counter((*piece, unpacked(ids)) for *piece, ids in pieces) == expected

    sequences = defaultdict(bytes)
    for sequence_id, offset, length, ids in sorted(
        collect_rows(packed_df, "sequence_id", "offset", "length", "ids")
    ):
        assert (4 * offset, 4 * length) == (len(sequences[sequence_id]), len(ids))
        assert offset + length <= 256
        sequences[sequence_id] += ids
    assert (
        dict(collect_rows(assemble_sequences(packed_df), "sequence_id", "ids"))
        == sequences
    )
    packed_df.unpersist()


@pytest.mark.usefixtures("either_route")
def test_token_store_round_trips_documents_in_doc_id_order(spark, output_dir):
    rows = [
        (i * 37 % 400, make_prose(i % 60, i)) for i in range(400)
    ] + make_edge_case_rows()
    write_token_store(
        documents(spark, rows),
        output_dir,
        resolve_tokenizer_path(),
        2,
        CompressionConfig(file_bytes=4000),
    )
    actual = sorted(
        collect_rows(
            read_token_store(spark, output_dir), "start", "doc_id", "n_tokens", "ids"
        )
    )
    starts, doc_ids, token_counts, token_ids = zip(*actual)
    assert Counter(zip(doc_ids, map(unpacked, token_ids))) == Counter(
        (doc_id, encode_text(text, 2)) for doc_id, text in rows
    )
    assert starts == (0, *accumulate(token_counts))[:-1]
    assert doc_ids == (None, None, *sorted(doc_ids[2:]))
    assert len(list(Path(output_dir).glob("*.tokens"))) > 4


def test_short_documents_compress_better_with_dictionary_and_allow_random_access(
    spark, output_dir
):
    rows = [(doc_id, make_prose(25, doc_id)) for doc_id in range(1500)]
    write_token_store(
        documents(spark, rows), output_dir, resolve_tokenizer_path(), 70_000
    )
    actual = collect_rows(
        read_token_store(spark, output_dir, [1499, 3, -5]),
        "doc_id",
        "ids",
        "stored_bytes",
    )
    assert sorted(doc_id for doc_id, _, _ in actual) == [3, 1499]
    for doc_id, ids, stored_bytes in actual:
        assert unpacked(ids) == encode_text(make_prose(25, doc_id), 70_000)
        assert stored_bytes < 0.75 * len(zstandard.compress(ids))

    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, rows), output_dir, resolve_tokenizer_path(), 2
        )


def test_token_store_rejects_mismatched_dictionary(spark, output_dir):
    write_token_store(
        documents(spark, [(1, "a text")]), output_dir, resolve_tokenizer_path(), 2
    )
    [dictionary_path] = Path(output_dir).glob("*.dictionary")
    dictionary_path.write_bytes(b"replaced on purpose")
    with pytest.raises(Exception, match="not the one that the ids were packed with"):
        read_token_store(spark, output_dir).collect()


def test_task_failures_do_not_drop_or_duplicate_pieces(spark):
    docs = documents(
        spark, [(doc_id, make_prose(doc_id, doc_id)) for doc_id in range(100)]
    )
    baseline, with_failures = (
        collect_rows(
            pack_documents(
                df, resolve_tokenizer_path(), fit=BestFitConfig(128), pool_pieces=40
            )
        )
        for df in (docs, inject_task_failures(docs.repartition(2)))
    )
    assert sorted(baseline) == sorted(with_failures)
