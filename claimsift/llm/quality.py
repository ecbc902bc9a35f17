"""Filter out documents whose text statistics are outliers for their language and source.

Fixed thresholds only suit one language and type of text. Instead, each group of documents gets its
own baseline, from a robust estimator that tolerates outliers in less than half of the group.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.llm.documents import doc_id, row_key, exclude_rows
from claimsift.llm.robust_covariance import (
    chi_square_quantile,
    fit_groups,
    mahalanobis_distance,
)
from claimsift.llm.storage import stored
from claimsift.llm.tasks import Columns, map_texts
from claimsift.llm.text_statistics import STATISTIC_COLUMNS, compute_text_statistics
from claimsift.operators.joins import lookup_join

# Maps each variance-stabilized feature expression to its minimum standard deviation. Document
# length is excluded because being long does not indicate low quality.
QUALITY_FEATURES = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_digits / word_chars))": 0.1,
    "asin(sqrt(n_dup_lines / n_lines))": 0.17,
    "asin(sqrt(n_repeat_words / n_words))": 0.17,
}


@dataclass(frozen=True)
class QualityRules:
    """A text fails the base checks if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows. Other texts are rejected above a distance
    threshold whose false positive rate on normally distributed vectors is ``false_alarms``. Within
    a language, sources with fewer than ``min_group`` texts share one baseline."""

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarms: float = 1e-6
    min_group: int = 30

    @property
    def max_distance(self) -> float:
        """The largest Mahalanobis distance at which a document is kept."""
        return math.sqrt(
            chi_square_quantile(len(QUALITY_FEATURES), 1 - self.false_alarms)
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """For each row of ``doc_id``, ``text``, ``lang`` and ``source``, return ``row``, ``doc_id``,
    the counts from ``compute_text_statistics``, ``base_failed``, ``distance`` and ``kept``.

    Baselines are fitted on all documents that pass the base checks. Feature vectors are
    deduplicated first, so that a heavily duplicated text cannot dominate a baseline.

    Null or empty text has no words, fails the base checks and gets a null distance. A null language
    or source is treated as a regular value. Duplicate rows and rows with a null id are each
    evaluated. Empty input returns an empty DataFrame.
    """

    def compute_batch_stats(batch: pa.RecordBatch) -> Columns:
        return *batch.columns[:-1], *compute_text_statistics(batch["text"])

    # xxhash64 skips nulls, so include a null indicator in the hash.
    language_key = F.xxhash64(F.isnull("lang"), "lang")
    origin_key = F.xxhash64(language_key, F.isnull("source"), "source")
    key_columns = ["row", "doc_id", "language", "origin"]
    texts = docs.select(row_key(), doc_id(), language_key, origin_key, "text").toDF(
        *key_columns, "text"
    )
    schema = ", ".join(f"{name} long" for name in key_columns + STATISTIC_COLUMNS)
    base_failed = (F.col("n_words") < max(rules.min_words, 1)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    features = stored(map_texts(texts, compute_batch_stats, schema)).withColumns(
        {
            "base_failed": base_failed,
            "vector": F.when(~base_failed, F.array(*map(F.expr, QUALITY_FEATURES))),
        }
    )

    baselines = _fit_group_baselines(
        features.filter("NOT base_failed"), rules.min_group
    )
    scored_docs = lookup_join(features, baselines, ["origin"], "left").withColumn(
        "distance", mahalanobis_distance(len(QUALITY_FEATURES))
    )
    is_inlier = F.coalesce(F.col("distance") <= rules.max_distance, F.lit(False))
    return scored_docs.select(
        "row",
        "doc_id",
        *STATISTIC_COLUMNS,
        "base_failed",
        "distance",
        is_inlier.alias("kept"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    return exclude_rows(
        docs, stored(evaluate_quality(docs, rules).filter("NOT kept").select("row"))
    )


def _fit_group_baselines(features: DataFrame, min_group_size: int) -> DataFrame:
    """Return the baseline estimate for each ``origin``, a (language, source) pair."""
    vectors = stored(features.select("language", "origin", "vector").distinct())
    group_key = F.when(F.col("count") >= min_group_size, F.col("origin")).otherwise(
        F.col("language")
    )
    origin_counts = vectors.groupBy("language", "origin").count()
    origin_groups = stored(origin_counts.select("origin", group_key.alias("group")))
    group_vectors = lookup_join(vectors, origin_groups, ["origin"]).select(
        "group", "vector"
    )
    estimates = fit_groups(
        stored(group_vectors.distinct()), list(QUALITY_FEATURES.values())
    )
    return lookup_join(origin_groups, estimates, ["group"]).drop("group")
