"""Detect licence notices: a trained classifier predicts each paragraph's licence family, and the
prediction is confirmed by matching against that family's templates."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm import license_notices
from claimsift.llm.documents import doc_id, sample_for_training, text_or_empty
from claimsift.llm.paragraph_classifier import UNKNOWN, ParagraphClassifier
from claimsift.llm.tasks import Columns, map_texts

_FINDINGS_SCHEMA = (
    "array<struct<family: string, start: int, end: int,"
    " probability: double, similarity: double, confirmed: boolean>>"
)

# A newline ends a paragraph if it follows the end of a sentence, precedes a blank line, or follows
# a line too long to have been wrapped. Other newlines are treated as line wrapping.
_PARAGRAPH_END = re.compile(
    r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n)|(?<=.{120}\n))"
)
_WORD = re.compile(r"[^\W_]+")

_EXAMPLE_CHARACTERS = 1500
_EXAMPLES_PER_FAMILY = 160


@dataclass(frozen=True)
class LicenseScanner:
    """Reports paragraphs classified as a licence family with at least ``min_probability``. A
    finding is confirmed if the paragraph contains at least a ``min_similarity`` fraction of the
    word bigrams in one of that family's templates."""

    classifier: ParagraphClassifier
    templates: Mapping[str, Sequence[frozenset]]
    min_probability: float = 0.5
    min_similarity: float = 0.7

    def findings(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return each text's findings in order, as tuples of the fields in ``scan_licenses``."""
        paragraphs, locations = [], []
        for row, text in enumerate(texts):
            start = 0
            for paragraph in _PARAGRAPH_END.split(text):
                paragraphs.append(paragraph)
                locations.append((row, start, start + len(paragraph)))
                start += len(paragraph) + 1
        probabilities = self.classifier.probabilities(pa.array(paragraphs, pa.string()))
        predictions = probabilities.argmax(axis=1)
        confidence = probabilities.max(axis=1)
        results = [[] for _ in texts]
        for i in np.flatnonzero(
            (predictions > 0) & (confidence >= self.min_probability)
        ):
            family = self.classifier.classes[predictions[i]]
            bigrams, templates = _word_bigrams(paragraphs[i]), self.templates.get(
                family, []
            )
            similarity = max(
                (len(bigrams & template) / len(template) for template in templates),
                default=0.0,
            )
            row, *span = locations[i]
            confirmed = similarity >= self.min_similarity
            results[row].append((family, *span, confidence[i], similarity, confirmed))
        return results


def train_scanner(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    templates: Mapping[str, Sequence[str]] | None = None,
    max_examples: int = 1500,
) -> LicenseScanner:
    """Train a scanner on augmented ``templates``, which default to those of common licences.

    The unknown class is trained on hard negatives and one paragraph from each of up to
    ``max_examples`` documents. If provided, ``labelled`` adds up to ``max_examples`` paragraphs
    with columns ``text`` and ``family`` (null for unknown).
    """
    templates = templates or license_notices.templates()
    template_bigrams = {
        family: list(filter(None, map(_word_bigrams, texts)))
        for family, texts in templates.items()
    }
    truncated_text = F.left(text_or_empty(), F.lit(_EXAMPLE_CHARACTERS)).alias("text")
    sample = sample_for_training(docs.select(truncated_text), max_examples).collect()
    rng = Random(0)
    paragraphs = (rng.choice(_PARAGRAPH_END.split(row.text)) for row in sample)
    # Filter out notices in the corpus so they are not used as negative examples.
    notice_bigrams = {
        bigram
        for family in template_bigrams.values()
        for template in family
        for bigram in template
    }
    background_texts = [
        text
        for text in paragraphs
        if not _has_bigram_overlap(_word_bigrams(text), notice_bigrams)
    ]

    # Add template words as negatives so a single word is not classified as a notice.
    words = sorted({word for bigram in notice_bigrams for word in bigram})
    word_negatives = [
        _augment_notice(word, background_texts, rng) for word in words * 3
    ]
    examples = [(text, UNKNOWN) for text in ["", *background_texts, *word_negatives]]
    for family, texts in [
        *templates.items(),
        *[(UNKNOWN, license_notices.HARD_NEGATIVES)] * 3,
    ]:
        weights = [
            1 + 3 * (text in license_notices.GRANTS.get(family, [])) for text in texts
        ]
        sampled_texts = rng.choices(texts, weights, k=_EXAMPLES_PER_FAMILY)
        examples += [
            (_augment_notice(text, background_texts, rng), family)
            for text in sampled_texts
        ]
    if labelled is not None:
        examples_df = labelled.select(
            truncated_text, F.coalesce("family", F.lit(UNKNOWN)).alias("family")
        )
        examples += sample_for_training(examples_df, max_examples).collect()
    return LicenseScanner(ParagraphClassifier.train(*zip(*examples)), template_bigrams)


def scan_licenses(docs: DataFrame, scanner: LicenseScanner) -> DataFrame:
    """Return each row's ``doc_id``, confirmed ``families``, ``license`` (the most probable of them
    or ``unknown``; ties go to the name that sorts last) and all ``findings``, each with ``family``,
    ``start``, ``end``, ``probability``, ``similarity`` and ``confirmed``.

    Every paragraph is classified. Null or empty text has no findings. Rows are processed
    independently, so IDs may be null or duplicated.
    """

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], scanner.findings(batch["text"].to_pylist())

    scanned_df = map_texts(
        docs.select(doc_id(), text_or_empty()),
        scan_batch,
        f"doc_id long, findings {_FINDINGS_SCHEMA}",
    )
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    scored_families = F.transform(
        confirmed,
        lambda finding: F.struct(finding.probability, finding.family.alias("family")),
    )
    return scanned_df.select(
        "doc_id",
        F.coalesce(F.array_max(scored_families)["family"], F.lit(UNKNOWN)).alias(
            "license"
        ),
        F.sort_array(F.array_distinct(confirmed["family"])).alias("families"),
        "findings",
    )


def _word_bigrams(text: str) -> frozenset[tuple[str, str]]:
    words = _WORD.findall(text.lower().replace("licence", "license"))
    return frozenset(zip(words, words[1:]))


def _has_bigram_overlap(bigrams: frozenset, notice_bigrams: set) -> bool:
    return 3 * len(bigrams & notice_bigrams) > len(bigrams)


def _augment_notice(text: str, background_texts: Sequence[str], rng: Random) -> str:
    """Randomly vary a notice's spelling, prepend a copyright line and/or embed it in other text."""
    if rng.random() < 0.15:
        text = text.replace("License", "Licence")
    if rng.random() < 0.2:
        text = f"Copyright (c) {rng.randrange(1990, 2030)} the authors. {text}"
    if background_texts and rng.random() < 0.4:
        words = rng.choice(background_texts).split()[: rng.randrange(60)]
        words.insert(rng.randrange(len(words) + 1), text)
        text = " ".join(words)
    return text
