"""Test decontamination against brute-force containment over all document-item pairs."""

import random
import re
from collections import Counter

import pytest

from claimsift.functions.literals import create_literal_df
from claimsift.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contamination,
)
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, make_prose, make_words

ITEM_SCHEMA = "item_id long, text string"


def shingles(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


@pytest.mark.parametrize(
    ("containment", "route"),
    [(ContainmentConfig(), "small"), (ContainmentConfig(0.4, 3), "large")],
)
def test_finds_all_pairs_meeting_containment_threshold(
    spark, request, containment, route
):
    if route == "large":
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(0)
    sizes = [4, 5, 6, 8, 12, 13, 20, 21, 36, 37, 60, 300]
    items = [
        (item_id, " ".join(make_words(size, f"item {item_id}")))
        for item_id, size in enumerate(sizes)
    ]
    rows = []
    for doc_id in range(300):
        item_words = rng.choice(items)[1].split()
        item_words = item_words[rng.randrange(1 + len(item_words) // 3) :]
        if doc_id % 3 == 0:
            item_words[rng.randrange(len(item_words))] = "changed"
        passage = rng.choice([" ", " | ", "!\n"]).join(item_words)
        prefix = make_prose(rng.choice([0, 30, 900]), doc_id)
        rows.append(
            (doc_id, f"{prefix} {passage.upper()} {make_prose(doc_id % 7, -doc_id)}")
        )
    rows += [
        (400, f"{make_prose(40_000, 'long')} {items[3][1]} {items[4][1]}"),
        *[(None, items[5][1])] * 2,
    ]
    items += [(None, items[6][1]), items[7], (90, None), (91, "")]

    shingled_items = {
        (item_id, frozenset(shingles(text, containment.shingle_words)))
        for item_id, text in items
    }
    expected = [
        (doc_id, item_id, len(item_shingles), len(item_shingles & doc_shingles))
        for doc_id, text in set(rows)
        for doc_shingles in [shingles(text, containment.shingle_words)]
        for item_id, item_shingles in shingled_items
        if item_shingles
        and len(item_shingles & doc_shingles)
        >= containment.threshold * len(item_shingles) - 1e-9
    ]
    matches = find_contamination(
        documents(spark, rows),
        create_literal_df(spark, items, ITEM_SCHEMA),
        containment,
    )
    pairs = collect_rows(matches, "doc_id", "item_id", "n_shingles", "n_shared")
    assert Counter(pairs) == Counter(expected)
    assert 100 < len(expected) < 330
    assert not any(
        node in get_physical_plan(matches)
        for node in ("EvalPython", "InArrow", "InPandas")
    )


@pytest.mark.parametrize(
    "items", [[], [(1, make_prose(80, "repeated")), (2, make_prose(70, "one version"))]]
)
def test_drops_only_contaminated_rows(spark, items):
    docs = documents(spark, make_edge_case_rows())
    clean_docs = drop_contaminated(docs, create_literal_df(spark, items, ITEM_SCHEMA))
    expected = [
        row for row in make_edge_case_rows() if row[1] not in dict(items).values()
    ]
    assert clean_docs.columns == docs.columns
    assert Counter(collect_rows(clean_docs, "doc_id", "text")) == Counter(expected)
