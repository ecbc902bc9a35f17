"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from claimsift.functions.literals import create_literal_df
from claimsift.llm import jaccard
from claimsift.llm.jaccard import JaccardJoin, drop_near_duplicates
from claimsift.llm.shingles import RANK_HASH_BITS
from claimsift.llm.skip_lists import find_candidate_pairs, prefix_length
from tests.comparing import collect_rows
from tests.llm.corpora import (
    LONG_TEXT_WORDS,
    documents,
    make_edge_case_rows,
    reference_split_words,
    make_prose,
    make_words,
)


def shingles(text, width=5):
    words = reference_split_words(text, fold_case=True)
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets, threshold):
    pairs = (
        (a, b, sets[a], sets[b])
        for a, b in combinations(sorted(sets), 2)
        if sets[a] and sets[b]
    )
    scores = {
        (a, b): Fraction(len(left & right), len(left | right))
        for a, b, left, right in pairs
    }
    return {pair: float(score) for pair, score in scores.items() if score >= threshold}


def reference_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def make_similar_texts():
    """Build edit chains, a dense cluster, shared passages, duplicates and borderline pairs."""
    rng = random.Random(0)

    def apply_random_edits(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = make_words(
                rng.randint(1, 2), rng.randrange(30)
            )
        return words

    texts = [
        apply_random_edits(make_words(120, "crowd"), rng.randrange(8))
        for _ in range(150)
    ]
    for chain in range(12):
        texts.append(make_words(rng.choice([8, 30, 90, 400]), chain))
        for _ in range(10):
            texts.append(
                apply_random_edits(texts[-1], rng.randrange(2 + len(texts[-1]) // 30))
            )
    texts += [make_words(70, "passage") + make_words(size, size) for size in range(40)]
    texts += [make_words(size, "limit") for size in (304, 404)] + [
        make_words(size, "beyond") for size in (304, 405)
    ]
    texts += [
        ["a", "b"],
        ["A", "\tb"],
        ["É"],
        ["é"],
        make_words(7, "tiny"),
        make_words(8, "tiny"),
    ]
    rng.shuffle(texts)
    return dict(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize(
    ("threshold", "width", "route"), [(0.75, 5, "small"), (0.5, 2, "large")]
)
def test_links_and_groups_match_brute_force(
    spark, request, monkeypatch, threshold, width, route
):
    if route == "large":
        request.getfixturevalue("nothing_is_small")
    monkeypatch.setattr(jaccard, "_BLOCK_MEMBERS", 20)
    texts = make_similar_texts()
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    join = JaccardJoin(
        documents(spark, texts.items()), threshold, width, order_slots=1 << 12
    )

    components = reference_components(texts, brute_force_similar_pairs(sets, threshold))
    groups = collect_rows(
        join.groups(), "doc_id", "n_shingles", "component_id", "is_first"
    )
    assert sorted(groups) == [
        (doc_id, len(sets[doc_id]), components[doc_id], components[doc_id] == doc_id)
        for doc_id in texts
    ]

    first_ids = {shingle_set: doc_id for doc_id, shingle_set in reversed(sets.items())}
    assert sorted(collect_rows(join.members())) == [
        (doc_id, first_ids[sets[doc_id]]) for doc_id in texts
    ]
    expected = brute_force_similar_pairs(
        {doc_id: shingle_set for shingle_set, doc_id in first_ids.items()}, threshold
    )
    assert sorted(collect_rows(join.links())) == sorted(
        (*pair, score) for pair, score in expected.items()
    )


def test_chunked_probing_preserves_candidate_pairs(spark):
    rng = random.Random(0)
    sets = {
        doc_id: frozenset(rng.sample(range(30), rng.randint(18, 28)))
        for doc_id in range(-40, 40)
    }
    postings = [
        (
            4 << RANK_HASH_BITS | shingle << 20,
            doc_id,
            len(shingle_set),
            len(shingle_set) - pos,
        )
        for doc_id, shingle_set in sets.items()
        for pos, shingle in enumerate(
            sorted(shingle_set)[: prefix_length(len(shingle_set), 0.75)]
        )
    ]
    postings_df = create_literal_df(
        spark, postings, "rank long, family long, size int, left int"
    )
    unchunked, chunked = (
        set(collect_rows(find_candidate_pairs(postings_df, 0.75, limit)))
        for limit in (10**6, 100)
    )
    assert (
        brute_force_similar_pairs(sets, 0.75).keys() < unchunked == chunked
        and len(unchunked) < 0.95 * 80 * 79 / 2
    )


def test_near_duplicate_cluster_avoids_quadratic_candidate_pairs(spark):
    def make_near_duplicate(doc_id):
        words = make_words(200, "crowd")
        words[doc_id % 200] = f"own{doc_id}"
        return doc_id, " ".join(words)

    join = JaccardJoin(documents(spark, map(make_near_duplicate, range(3000))))
    assert set(collect_rows(join.groups(), "component_id", "component_size")) == {
        (0, 3000)
    }
    assert join.candidates.count() < 3000


def test_dedup_keeps_one_row_per_group_with_edge_cases(spark):
    duplicates = [
        (9100, make_prose(LONG_TEXT_WORDS, "long") + " and more"),
        (9101, make_prose(90, "nameless").upper()),
    ]
    docs = documents(
        spark, make_edge_case_rows() + duplicates + [(9102, make_prose(90, "nameless"))]
    )
    deduped_df = drop_near_duplicates(docs)
    expected = set(make_edge_case_rows()) - {(None, make_prose(90, "nameless"))} | {
        duplicates[1],
        (9102, make_prose(90, "nameless")),
    }
    assert deduped_df.columns == docs.columns
    assert Counter(collect_rows(deduped_df, "doc_id", "text")) == Counter(expected)
