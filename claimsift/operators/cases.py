"""Sessionise each provider's alerts into cases, split by inactivity gaps of at least a week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_MICROS = 168 * 3600 * 1_000_000

CASE_KEY = ["provider", "opened_at"]
CASE_SCHEMA = (
    "provider string, opened_at timestamp, last_alert_at timestamp, "
    "alert_rows long, max_fraud_score double"
)


def compute_case_upserts(existing_cases: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the cases that ``alerts`` create and the ``existing_cases`` that they update.

    Alerts in the same one-week tumbling window are less than a week apart, so they share a case.
    Pre-aggregating them leaves one row per provider and week to sort, regardless of alert volume.
    """
    alert_sessions = alerts.select(
        "provider",
        F.col("loaded_at").alias("opened_at"),
        F.col("loaded_at").alias("last_alert_at"),
        F.lit(1).alias("alert_rows"),
        F.col("fraud_score").alias("max_fraud_score"),
        F.lit(True).alias("changed"),
    )
    start_micros = F.unix_micros("opened_at")
    weekly_sessions = _merge_sessions(
        alert_sessions, start_micros - F.pmod(start_micros, F.lit(SESSION_GAP_MICROS))
    )
    sessions = weekly_sessions.unionByName(
        existing_cases.withColumn("changed", F.lit(False))
    )

    provider_window = Window.partitionBy("provider").orderBy("opened_at")
    preceding_window = provider_window.rowsBetween(Window.unboundedPreceding, -1)
    gap_micros = start_micros - F.unix_micros(
        F.max("last_alert_at").over(preceding_window)
    )
    with_start_flag = sessions.withColumn("opens", gap_micros >= SESSION_GAP_MICROS)
    with_case_number = with_start_flag.withColumn(
        "case_no", F.count_if("opens").over(provider_window)
    )
    return (
        _merge_sessions(with_case_number, F.col("case_no"))
        .filter("changed")
        .drop("changed")
    )


def _merge_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    merged = sessions.groupBy("provider", group_key.alias("part")).agg(
        F.min("opened_at").alias("opened_at"),
        F.max("last_alert_at").alias("last_alert_at"),
        F.sum("alert_rows").alias("alert_rows"),
        F.max("max_fraud_score").alias("max_fraud_score"),
        F.bool_or("changed").alias("changed"),
    )
    return merged.drop("part")
