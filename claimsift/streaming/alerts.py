"""Streaming jobs that read from the stage table."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from claimsift.operators import cases
from claimsift.operators.alerts import is_alert, is_high_risk, build_production_alerts
from claimsift.operators.flagging import FLAG_KEY
from claimsift.reporting import report
from claimsift.schemas import AMOUNT
from claimsift.sources.alert_tables import AlertTables
from claimsift.sources.batch_tables import AppendTable, KeyedTable
from claimsift.streaming.job import StageStreamJob, advance_state, foreach_batch


class StageToAlerts(StageStreamJob):
    """Writes staged rows that qualify as alerts to the production table exactly once.

    The file sink commits each batch to its metadata log, so replaying a batch is idempotent.
    """

    name = "stage_to_alerts"
    needs_order = False

    @cached_property
    def alert_tables(self) -> AlertTables:
        return AlertTables(self.spark, self.output_dir)

    def writer(self) -> DataStreamWriter:
        sink = self.alert_tables.alerts_sink()
        return (
            build_production_alerts(self.stage())
            .writeStream.format("parquet")
            .option("path", sink)
        )

    def result(self) -> DataFrame:
        return self.alert_tables.alerts()


class FirstAlerts(StageStreamJob):
    """Emits one alert per claim and rule, regardless of how often or how late it is restaged.

    The state store holds one row per emitted alert, and each batch looks up only its own keys.
    There is no watermark because duplicates must be detected no matter how late they arrive.
    """

    name = "first_alerts"

    @cached_property
    def raised(self) -> AppendTable:
        return AppendTable(
            self.spark,
            self.path("first_alerts"),
            "claimid string, flag_type string, provider string, risk_score double, "
            "fraud_score double, loaded_at timestamp",
        )

    def writer(self) -> DataStreamWriter:
        alerts = self.stage().filter(is_alert() & F.col("claimid").isNotNull())
        # Keep the earliest load, breaking ties by the highest values in the other columns.
        negated_time = -F.unix_micros("loaded_at")
        priority = F.struct(
            negated_time, "fraud_score", "risk_score", "provider", "loaded_at"
        )
        # In a stream, current_timestamp() is the batch timestamp, which is stable across replays.
        timestamped = alerts.withColumn("batch_time", F.current_timestamp())
        first_alerts = timestamped.groupBy(*FLAG_KEY).agg(
            F.max(priority).alias("first"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        new_alerts = first_alerts.filter("is_new").select(*FLAG_KEY, "first.*")
        return foreach_batch(new_alerts, self.apply).outputMode("update")

    def apply(self, new_alerts: DataFrame, batch_id: int) -> None:
        if not self.raised.append(batch_id, new_alerts):
            advance_state(new_alerts)

    def result(self) -> DataFrame:
        return self.raised.read()


class SummaryReport(StageStreamJob):
    """Updates the per-rule summary report incrementally.

    State is one row of totals per rule and provider, the minimum needed for exact provider counts.
    """

    name = "summary_report"
    needs_order = False

    @cached_property
    def reports(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.path("summary_report"),
            "flag_type string, flagged_count long, avg_fraud_score double, avg_claim_amt double, "
            "unique_providers long, confirmed_fraud_count long",
            ["flag_type"],
        )

    def writer(self) -> DataStreamWriter:
        provider_totals = (
            self.stage()
            .filter(is_alert())
            .groupBy("flag_type", "provider")
            .agg(
                F.count("*").alias("alerts"),
                F.sum("fraud_score").alias("scores"),
                F.count(AMOUNT).alias("priced"),
                F.sum(AMOUNT).alias("amount"),
                F.count_if(F.col("is_fraud") == 1).alias("confirmed"),
            )
        )
        return foreach_batch(provider_totals, self.apply).outputMode("complete")

    def apply(self, provider_totals: DataFrame, batch_id: int) -> None:
        rule_summaries = provider_totals.groupBy("flag_type").agg(
            F.sum("alerts").alias("flagged_count"),
            (F.sum("scores") / F.sum("alerts")).alias("avg_fraud_score"),
            F.try_divide(F.sum("amount"), F.sum("priced")).alias("avg_claim_amt"),
            F.count("provider").alias("unique_providers"),
            F.sum("confirmed").alias("confirmed_fraud_count"),
        )
        if not self.reports.upsert(batch_id, rule_summaries):
            advance_state(provider_totals)

    def result(self) -> DataFrame:
        return self.reports.read()


class TaskIntervals(StageStreamJob):
    """Counts staged, alert and high-risk rows per ten-minute tumbling window.

    There is no watermark: state grows by only 144 rows a day, and late loads are still counted.
    """

    name = "task_intervals"
    needs_order = False

    @cached_property
    def intervals(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.path("task_intervals"),
            "interval_start timestamp, stage_rows long, alert_rows long, high_risk_rows long",
            ["interval_start"],
        )

    def writer(self) -> DataStreamWriter:
        counts = (
            self.stage()
            .groupBy(F.window("loaded_at", "10 minutes"))
            .agg(
                F.count("*").alias("stage_rows"),
                F.count_if(is_alert()).alias("alert_rows"),
                F.count_if(is_high_risk()).alias("high_risk_rows"),
            )
        )
        updates = counts.withColumn("interval_start", F.col("window.start"))
        return foreach_batch(updates, self.apply).outputMode("update")

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        if not self.intervals.upsert(batch_id, updates):
            advance_state(updates)

    def result(self) -> DataFrame:
        return self.intervals.read()


class ProviderCases(StageStreamJob):
    """Sessionizes each provider's alerts into cases that close after a week of inactivity.

    Spark's session windows either withhold open cases or retain all closed ones in state. This job
    uses the case table as its state, and each batch reads only cases recent enough to be extended.
    Loads must arrive in ``loaded_at`` order.
    """

    name = "provider_cases"

    @cached_property
    def cases(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.path("provider_cases"), cases.CASE_SCHEMA, cases.CASE_KEY
        )

    def writer(self) -> DataStreamWriter:
        alerts = self.stage().filter(is_alert() & F.col("provider").isNotNull())
        case_inputs = alerts.select("provider", "loaded_at", "fraud_score")
        return foreach_batch(case_inputs, self.apply)

    def apply(self, alerts: DataFrame, batch_id: int) -> None:
        cutoff = alerts.agg(
            F.min(F.unix_micros("loaded_at")) - cases.SESSION_GAP_MICROS
        ).first()[0]
        if cutoff is not None:
            recent_cases = self.cases.read(
                F.col("last_alert_at") > F.timestamp_micros(F.lit(cutoff))
            )
            self.cases.upsert(
                batch_id, cases.compute_case_upserts(recent_cases, alerts)
            )

    def result(self) -> DataFrame:
        return self.cases.read()


def stream_stage_to_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write staged alerts to the production table exactly once, even across restarts."""
    alerts = StageToAlerts.backfill(spark, data_dir, output_dir)
    report("alerts table", [{"alert_rows": alerts.count()}])
    return alerts


def stream_first_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate alerts by claim and rule across retried loads and later runs."""
    return FirstAlerts.backfill(spark, data_dir, output_dir)


def stream_summary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the per-rule alert report without rescanning earlier alerts."""
    return SummaryReport.backfill(spark, data_dir, output_dir)


def stream_task_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count staged, alert and high-risk rows per ten-minute interval."""
    return TaskIntervals.backfill(spark, data_dir, output_dir)


def stream_provider_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each provider's alerts into cases so investigators can review them together."""
    return ProviderCases.backfill(spark, data_dir, output_dir)
