"""Provider-level models: fraud classification and peer group clustering."""

import math
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.numbers import zero_if_null, total
from claimsift.models.evaluation import data_split, compute_classification_metrics
from claimsift.models.linear import (
    LogisticModel,
    fit_logistic,
    compute_feature_scales,
    standardised_array,
)
from claimsift.schemas import AMOUNT, INPATIENT
from claimsift.workspace import materialize

BILLING_FEATURES = ("log_claims", "inpatient_share", "log_amount")
PROVIDER_FEATURES = (
    *BILLING_FEATURES,
    "log_visit_amount",
    "log_claims_per_patient",
    "log_duration",
    "log_stay",
    "mean_conditions",
    "deceased_share",
)

_L2_PENALTY = 0.005


def build_provider_features(curated_df: DataFrame) -> DataFrame:
    """Aggregate claim and patient features per provider. No feature uses its label or ID."""
    claim_count = F.count("*")
    patient_count = F.greatest(F.count_distinct("beneid"), F.lit(1))
    log_visit_amount = F.when(F.col("claim_type") != INPATIENT, _clipped_log1p(AMOUNT))
    providers_df = (
        curated_df.filter(F.col("provider").isNotNull())
        .groupBy("provider")
        .agg(
            claim_count.alias("claim_rows"),
            F.max("is_fraud").alias("is_fraud"),
            *_billing_features(),
            F.coalesce(F.avg(log_visit_amount), F.avg(_clipped_log1p(AMOUNT))).alias(
                "log_visit_amount"
            ),
            F.log(claim_count / patient_count).alias("log_claims_per_patient"),
            F.avg(_clipped_log1p("claim_duration_days")).alias("log_duration"),
            F.avg(_clipped_log1p("los_days")).alias("log_stay"),
            zero_if_null(F.avg("chronic_condition_count")).alias("mean_conditions"),
            (F.count_if("is_deceased") / claim_count).alias("deceased_share"),
        )
    )
    return providers_df.withColumn("data_split", data_split())


def fit_provider_classifier(train_df: DataFrame) -> LogisticModel:
    """Fit a logistic regression of ``is_fraud`` on provider features.

    Falls back to a model of claim volume alone if the full model's training ROC AUC is below that
    baseline. If either class is missing, the model predicts the smoothed fraud rate.
    """
    full_model = fit_logistic(train_df, PROVIDER_FEATURES, _L2_PENALTY)
    if full_model is None:
        positives, negatives = train_df.agg(
            total("is_fraud"), total(1 - F.col("is_fraud"))
        ).first()
        return LogisticModel([], [], math.log((positives + 1) / (negatives + 1)))
    score_map = F.create_map(
        F.lit("full"), full_model.probability(), F.lit("volume"), F.col("log_claims")
    )
    scores_df = train_df.select(
        "is_fraud", F.explode(score_map).alias("ranking", "fraud_score")
    )
    auc_by_model = dict(
        compute_classification_metrics(scores_df, "ranking")
        .select("ranking", "roc_auc")
        .collect()
    )
    if auc_by_model["full"] < auc_by_model["volume"]:
        return fit_logistic(train_df, ["log_claims"], _L2_PENALTY)
    return full_model


def cluster_peer_groups(
    claims_df: DataFrame, num_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster providers by k-means on standardised billing features; add the centroid distance."""
    valid_df = claims_df.filter(F.col("provider").isNotNull())
    providers_df = materialize(valid_df.groupBy("provider").agg(*_billing_features()))
    scales = compute_feature_scales(providers_df, BILLING_FEATURES)
    scaled_df = providers_df.withColumn("point", standardised_array(scales))
    if any(scale.deviation for scale in scales):
        vectors_df = scaled_df.withColumn("features", array_to_vector(F.col("point")))
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=200, tol=0.01, predictionCol="peer_group"
        )
        clustered_df = kmeans.fit(vectors_df).transform(vectors_df)
    else:
        clustered_df = scaled_df.withColumn("peer_group", F.lit(0))

    dims = range(len(BILLING_FEATURES))
    centroid = F.array(*[F.avg(F.col("point")[dim]) for dim in dims]).alias("centre")
    # Safe to broadcast: at most ``num_clusters`` rows.
    centroids_df = F.broadcast(clustered_df.groupBy("peer_group").agg(centroid))
    distance = reduce(
        F.hypot, [F.col("point")[dim] - F.col("centre")[dim] for dim in dims]
    )
    return clustered_df.join(centroids_df, "peer_group").select(
        *providers_df.columns, "peer_group", distance.alias("peer_distance")
    )


def _billing_features() -> list[Column]:
    agg_exprs = (
        F.log(F.count("*")),
        F.count_if(F.col("claim_type") == INPATIENT) / F.count("*"),
        F.avg(_clipped_log1p(AMOUNT)),
    )
    return [expr.alias(name) for expr, name in zip(agg_exprs, BILLING_FEATURES)]


def _clipped_log1p(col_name: str) -> Column:
    """Return ``log1p`` of a column, treating null and negative values as 0."""
    return F.log1p(F.greatest(col_name, F.lit(0)))
