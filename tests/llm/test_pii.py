"""Test the PII patterns, BiLSTM and CRF decoder against reference calculations, and the trained
tagger on held-out text. All addresses, numbers and keys here are synthetic."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from claimsift.functions.literals import create_literal_df
from claimsift.llm import crf
from claimsift.llm.lstm import BiLstm
from claimsift.llm.pii import bootstrap_tagger, find_personal_data, train_tagger
from claimsift.llm.pii_examples import generate_synthetic_examples
from claimsift.llm.pii_patterns import PATTERNS, is_valid, find_pattern_spans
from claimsift.llm.span_tagger import Span
from tests.comparing import collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, make_prose

TEXT_FRAGMENTS = [
    *"@.._-+ ()é",
    "a",
    "b.c",
    "1",
    "25",
    "256",
    "1.2.3.4",
    "4111111111111111",
    "+1 555",
    "0123456",
]


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(
        documents(spark, [(doc_id, make_prose(80, doc_id)) for doc_id in range(200)])
    )


def path_scores(emissions, transitions):
    """Return the score of every tag path, given ``emissions`` indexed by position and tag."""
    paths = list(product(range(len(transitions)), repeat=len(emissions)))
    transition_scores = [transitions[(0, *path), (*path, 0)].sum() for path in paths]
    return dict(
        zip(
            paths,
            transition_scores + emissions[np.arange(len(emissions)), paths].sum(axis=1),
        )
    )


def numeric_gradient(loss, values, step):
    gradient = np.zeros(values.shape)
    for index in np.ndindex(values.shape):
        original = values[index]
        for sign in (1, -1):
            values[index] = original + sign * step
            gradient[index] += sign * loss() / (2 * step)
        values[index] = original
    return gradient


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@example("a@b.c_d@e.f 1.2.3.4.5.6.7.8")
@settings(deadline=None, database=None, max_examples=300)
def test_pattern_spans_match_plain_regex_search(text):
    expected = [
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    assert find_pattern_spans(pa.array([text, None])) == [
        sorted(expected, key=lambda span: span.start),
        [],
    ]


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("0255.0.0.255", ["ip"]),
        ("1256.1.1.1", []),
        ("4111 1111-1111 1111", ["card"]),
        ("4111 1111 1111 1112", []),
        ("4111111111111111 0000", []),
        ("4222222222222", []),
        ("+1 (555) 010-123", ["phone"]),
        ("+1 (555) 010-12", []),
        ("1.2.3.4@mail.example", ["email", "ip"]),
        pytest.param(
            "a" * 300_000 + " a@b.c " + "1" * 300_000 + ".1.1.1",
            ["email"],
            id="long runs",
        ),
    ],
)
def test_pattern_matches_are_validated(text, kinds):
    assert [span.kind for span in find_pattern_spans(pa.array([text]))[0]] == kinds


def test_backpropagation_matches_numeric_gradients():
    rng = np.random.default_rng(0)
    network = BiLstm.untrained(4, 2, 3, 2, rng)
    symbols = rng.integers(4, size=(5, 2))
    grad_output = rng.normal(size=(5, 2, 2)).astype(np.float32)
    network.scores(symbols, traces := [])
    for name, gradient in network.gradients(symbols, traces, grad_output).items():
        expected = numeric_gradient(
            lambda: (network.scores(symbols) * grad_output).sum(),
            vars(network)[name],
            0.01,
        )
        assert gradient == pytest.approx(expected, abs=2e-3)


def test_crf_gradients_match_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(4, 3, 1))
    transitions = rng.normal(size=(3, 3))
    tags = (
        1,
        2,
        2,
        0,
    )

    def loss():
        scores_by_path = path_scores(emissions[:, :, 0], transitions)
        return np.logaddexp.reduce(list(scores_by_path.values())) - scores_by_path[tags]

    gradients = crf.nll_gradients(emissions, transitions, np.array(tags)[:, None])
    for gradient, values in zip(gradients, (emissions, transitions)):
        assert gradient == pytest.approx(numeric_gradient(loss, values, 1e-5), abs=1e-6)


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_on_segments_between_pruned_positions_finds_global_best_path(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(7, 3))
    transitions = rng.normal(size=(3, 3))
    emissions[2, 0] = (
        emissions[2, 1:].max() + crf.viterbi_pruning_margin(transitions) + 1e-9
    )
    scores_by_path = path_scores(emissions, transitions)
    decoded = crf.viterbi_decode(
        np.delete(emissions, 2, axis=0), np.array([2, 4]), transitions
    )
    assert tuple(np.insert(decoded, 2, 0)) == max(
        scores_by_path, key=scores_by_path.get
    )


def test_exact_match_precision_and_recall_on_held_out_spans(tagger):
    texts, labels = zip(
        *generate_synthetic_examples(
            [make_prose(80, f"unseen {n}") for n in range(50)], 1000, seed=1
        )
    )
    expected = {(i, span) for i, spans in enumerate(labels) for span in spans}
    predicted = {
        (i, span) for i, spans in enumerate(tagger.spans(texts)) for span in spans
    }
    assert len(predicted & expected) > 0.93 * max(len(expected), len(predicted))


def test_span_is_not_split_at_window_boundaries(tagger):
    filler = make_prose(200, "filler")
    phone = "(555) 010-4477"
    texts = [f"{filler[:start - 1]} {phone} {filler}" for start in range(340, 420)]
    assert tagger.spans(texts) == [
        [Span("phone", start, start + len(phone))] for start in range(340, 420)
    ]


def test_tagger_supplements_patterns_and_preserves_clean_text(spark, tagger):
    pii_text = "Lo 😀 kim@mail.example mi kim.lee [at] mail [dot] org"
    pii_text += " tu 555-010-4477 on 2024-03-15 vo."
    rows = [(1, make_prose(30_000, "before") + " " + pii_text), *make_edge_case_rows()]
    actual = collect_rows(
        find_personal_data(documents(spark, rows), tagger, redact=True)
    )
    [(doc_id, spans, text)] = [row for row in actual if row[1]]
    assert len(actual) == len(rows) and doc_id == 1
    assert [span["by_pattern"] for span in spans] == [True, False, False]
    assert (
        text
        == make_prose(30_000, "before")
        + " Lo 😀 [EMAIL] mi [EMAIL] tu [PHONE] on 2024-03-15 vo."
    )


def test_tagger_learns_custom_entity_type_from_labelled_spans(spark):
    def make_example(seed):
        prefix = make_prose(2 + seed % 5, seed) + " "
        span = {"kind": "patient", "start": len(prefix), "end": len(prefix) + 9}
        return f"{prefix}BENE{seed * 7919 % 100_000:05d} {make_prose(4, -seed)}", [span]

    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    custom_tagger = train_tagger(
        create_literal_df(
            spark, [*map(make_example, range(300)), (None, None)], schema
        ),
        steps=60,
    )
    text, [span] = make_example(1234)
    assert custom_tagger.spans([text]) == [[Span(**span)]]


def test_substring_of_overlong_number_is_not_redacted_as_phone(spark):
    class PartialSpanTagger:
        def spans(self, texts):
            return [[Span("phone", 4, 15)] for _ in texts]

    rows = [(1, "No 1234567890123456."), (2, "No 123456789012345.")]
    actual = dict(
        collect_rows(
            find_personal_data(documents(spark, rows), PartialSpanTagger(), True),
            "doc_id",
            "text",
        )
    )
    assert actual == {1: "No 1234567890123456.", 2: "No [PHONE]."}
