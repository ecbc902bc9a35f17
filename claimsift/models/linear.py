"""Small, interpretable logistic models on standardised features, applied as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.features import to_model_input
from claimsift.functions.literals import create_literal_df
from claimsift.functions.numbers import sigmoid, stable_stddev

INTERCEPT = "intercept"
TERMS_SCHEMA = (
    "term string, feature_mean double, feature_std double, coefficient double"
)


@dataclass(frozen=True)
class FeatureScale:
    """A feature's mean and sample standard deviation."""

    feature: str
    mean: float | None
    deviation: float | None

    def standardised(self) -> Column:
        """Return the feature's z-score, or 0 if the feature is constant."""
        if not self.deviation:
            return F.lit(0.0)
        return (to_model_input(self.feature) - self.mean) / self.deviation


def compute_feature_scales(
    df: DataFrame, features: Sequence[str]
) -> list[FeatureScale]:
    """Compute each feature's mean and standard deviation in a single aggregation."""
    feature_cols = [to_model_input(name) for name in features]
    stats_row = df.agg(
        *[F.struct(F.avg(column), stable_stddev(column)) for column in feature_cols]
    ).first()
    return [FeatureScale(name, *stats) for name, stats in zip(features, stats_row)]


def standardised_array(scales: Sequence[FeatureScale]) -> Column:
    """Return the standardised features as an array column."""
    return F.array(*[scale.standardised() for scale in scales])


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression with an intercept and one coefficient per standardised feature."""

    scales: Sequence[FeatureScale]
    coefficients: Sequence[float]
    intercept: float

    def probability(self) -> Column:
        terms = (
            w * scale.standardised() for scale, w in zip(self.scales, self.coefficients)
        )
        return sigmoid(sum(terms, F.lit(self.intercept)))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per term, with its scaling parameters and coefficient."""
        rows = [
            (scale.feature, scale.mean, scale.deviation, coefficient)
            for scale, coefficient in zip(self.scales, self.coefficients)
        ]
        return create_literal_df(
            spark, [*rows, (INTERCEPT, None, None, self.intercept)], TERMS_SCHEMA
        )

    @classmethod
    def from_table(cls, terms_df: DataFrame) -> "LogisticModel":
        terms = {row.term: row for row in terms_df.collect()}
        intercept = terms.pop(INTERCEPT).coefficient
        rows = [terms[name] for name in sorted(terms)]
        scales = [
            FeatureScale(row.term, row.feature_mean, row.feature_std) for row in rows
        ]
        return cls(scales, [row.coefficient for row in rows], intercept)


def fit_logistic(
    labelled_df: DataFrame, features: Sequence[str], l2_penalty: float
) -> LogisticModel | None:
    """Minimise the mean log loss of ``is_fraud`` plus ``l2_penalty`` times the squared coefficients.

    The intercept is not penalised. Returns None unless both classes are present. ``labelled_df``
    is scanned several times, so prefer a materialised table.
    """
    if not labelled_df.agg(F.min("is_fraud") < F.max("is_fraud")).first()[0]:
        return None
    scales = compute_feature_scales(labelled_df, features)
    feature_vector = array_to_vector(standardised_array(scales))
    train_df = labelled_df.select(
        feature_vector.alias("features"), F.col("is_fraud").alias("label")
    )
    # Spark scales the L2 term by regParam / 2.
    model = LogisticRegression(regParam=2 * l2_penalty, standardization=False).fit(
        train_df
    )
    return LogisticModel(scales, model.coefficients.toArray().tolist(), model.intercept)
