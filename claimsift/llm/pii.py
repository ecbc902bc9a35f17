"""Detect PII using regex patterns for standard formats and a trained tagger for what they miss."""

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm.documents import doc_id, sample_for_training, text_or_empty
from claimsift.llm.pii_examples import generate_synthetic_examples
from claimsift.llm.pii_patterns import is_valid, find_pattern_spans
from claimsift.llm.span_tagger import Span, SpanTagger
from claimsift.llm.tasks import Columns, map_texts

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_PASSAGE_CHARACTERS = 500
_ALNUM_CONTINUATION_RE = re.compile(r"(?<=[A-Za-z0-9])[A-Za-z0-9]")

# Minimal patterns that a tagged span must match, for the kinds that have no digit validation.
_PLAUSIBILITY_PATTERNS = {
    "email": re.compile(r"\w ?(@|[\[(]at[\])]) ?[\w-]+ ?(\.|[\[(]dot[\])]) ?\w"),
    "secret": re.compile(r"^(?=.*[0-9])(?=.*[A-Za-z])\S{16,}$"),
}


def train_tagger(
    labelled_docs: DataFrame, max_examples: int = 20_000, **train_kwargs: int
) -> SpanTagger:
    """Train a tagger on at most ``max_examples`` passages with ``text`` and ``spans``, an array of
    ``kind``, ``start`` and ``end``. Any kind is allowed; null text or spans are treated as empty.
    ``train_kwargs`` are passed to ``SpanTagger.train``."""
    sample = sample_for_training(
        labelled_docs.select(text_or_empty(), "spans"), max_examples
    ).collect()
    examples = [
        (text, [Span(span.kind, span.start, span.end) for span in spans or []])
        for text, spans in sample
    ]
    return SpanTagger.train(examples, **train_kwargs)


def bootstrap_tagger(docs: DataFrame, max_passages: int = 2000) -> SpanTagger:
    """Train a tagger without labels by inserting synthetic values into at most ``max_passages``
    passages from ``docs``. It detects ``email``, ``ip``, ``card``, ``phone`` and ``secret``.
    """
    passages = docs.select(
        F.left(text_or_empty(), F.lit(_PASSAGE_CHARACTERS)).alias("text")
    )
    sample = sample_for_training(passages, max_passages).collect()
    return SpanTagger.train(generate_synthetic_examples([row.text for row in sample]))


def find_personal_data(
    docs: DataFrame, tagger: SpanTagger, redact: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and sorted ``spans``: ``kind``, ``start`` and ``end`` in code
    points, and ``by_pattern``. With ``redact``, add ``text`` with each span replaced by ``[KIND]``.

    The tagger scans the full text. Pattern matches are always kept, even when they overlap. A
    tagged span is expanded to word boundaries, and is added only if it then overlaps no pattern
    match and passes validation for its kind.

    Null text is treated as empty and has no spans. Rows are processed independently, so ids may be
    null or duplicated.
    """

    def detect_pii(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        spans = list(
            map(
                _merge_spans,
                texts,
                find_pattern_spans(batch["text"]),
                tagger.spans(texts),
            )
        )
        return (
            batch["doc_id"],
            spans,
            *([list(map(_redact_spans, texts, spans))] if redact else []),
        )

    schema = f"doc_id long, spans {_SPANS_SCHEMA}" + (", text string" if redact else "")
    return map_texts(docs.select(doc_id(), text_or_empty()), detect_pii, schema)


def _merge_spans(text: str, matched: list[Span], tagged: list[Span]) -> list[tuple]:
    starts = [span.start for span in matched]
    running_max_ends = [0, *accumulate((span.end for span in matched), max)]
    extra_spans = [
        (kind, start, end, False)
        for kind, start, end in _align_to_word_boundaries(text, tagged)
        if running_max_ends[bisect_left(starts, end)] <= start
        and _is_plausible(kind, text[start:end])
    ]
    return sorted(
        [(*span, True) for span in matched] + extra_spans, key=lambda span: span[1]
    )


def _align_to_word_boundaries(text: str, spans: list[Span]) -> Iterator[Span]:
    """Trim trailing whitespace from each span and expand it to whole alphanumeric runs."""
    prev_end = 0
    for kind, start, end in spans:
        end = start + len(text[start:end].rstrip())
        if prev_end <= start < end:
            while _ALNUM_CONTINUATION_RE.match(text, start):
                start -= 1
            while _ALNUM_CONTINUATION_RE.match(text, end):
                end += 1
            prev_end = end
            yield Span(kind, start, end)


def _is_plausible(kind: str, value: str) -> bool:
    return (
        bool(_PLAUSIBILITY_PATTERNS[kind].search(value))
        if kind in _PLAUSIBILITY_PATTERNS
        else is_valid(kind, value)
    )


def _redact_spans(text: str, spans: list[tuple]) -> str:
    parts, prev_end = [], 0
    for kind, start, end, _ in spans:
        if start >= prev_end:
            parts += [text[prev_end:start], f"[{kind.upper()}]"]
        prev_end = max(prev_end, end)
    return "".join(parts) + text[prev_end:]
