"""Deduplicate redelivered records to the latest row per key.

Each aggregation accepts its own output as input and is insensitive to order and duplicates.
Upserting a batch therefore only requires aggregating it with the existing rows for its keys,
and every task performs a partial aggregation before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.functions.keys import prepend_key_hash
from claimsift.operators.alerts import is_alert
from claimsift.operators.flagging import FLAG_KEY
from claimsift.schemas import AMOUNT

# Versions are compared on these columns, in order; the maximum is the latest version.
_ALERT_PRECEDENCE = ("scored_at", "loaded_at", "fraud_score", "risk_score", "provider")
_CLAIM_PRECEDENCE = (
    "received_at",
    "amount",
    "claimstartdt",
    "claimenddt",
    "provider",
    "beneid",
    "claim_type",
)


def select_alert_versions(stage: DataFrame) -> DataFrame:
    """Select staged rows with a non-null claim id and flag type for ``get_latest_alerts``."""
    first_loaded_at = F.col("loaded_at").alias("first_loaded_at")
    return stage.dropna(subset=FLAG_KEY).select(
        *FLAG_KEY, *_ALERT_PRECEDENCE, first_loaded_at
    )


def get_latest_alerts(versions: DataFrame) -> DataFrame:
    """Return the most recently scored version per claim and rule, with its first load time."""
    aggregated = versions.groupBy(prepend_key_hash(*FLAG_KEY)).agg(
        F.max(F.struct(*_ALERT_PRECEDENCE)).alias("latest"),
        F.min("first_loaded_at").alias("first_loaded_at"),
    )
    latest = aggregated.select(*FLAG_KEY, "latest.*", "first_loaded_at")
    return latest.withColumn("is_open", F.coalesce(is_alert(), F.lit(False)))


def select_claim_versions(claims: DataFrame) -> DataFrame:
    """Select claims with a non-null id for ``get_latest_claims``."""
    valid_claims = claims.filter(F.col("claimid").isNotNull()).withColumnRenamed(
        AMOUNT, "amount"
    )
    return valid_claims.select(
        "claimid",
        *_CLAIM_PRECEDENCE,
        F.col("received_at").alias("first_received_at"),
        F.lit(False).alias("amount_changed"),
    )


def get_latest_claims(versions: DataFrame) -> DataFrame:
    """Return each claim's latest version, first receipt time and whether its amount ever changed."""
    amount_changed = F.bool_or("amount_changed") | (F.min("amount") < F.max("amount"))
    aggregated = versions.groupBy(prepend_key_hash("claimid")).agg(
        F.max(F.struct(*_CLAIM_PRECEDENCE)).alias("latest"),
        F.min("first_received_at").alias("first_received_at"),
        amount_changed.alias("amount_changed"),
    )
    return aggregated.select(
        "claimid", "latest.*", "first_received_at", "amount_changed"
    )
