"""Jobs that incrementally update stored tables as claims, patient records and loads arrive.

Each table is a class whose ``apply`` method processes one batch. The corresponding job backfills
the table from the input tables in a few batches.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.dates import to_utc_date
from claimsift.models.scoring import score
from claimsift.operators import baselines, merges, patients
from claimsift.operators.alerts import build_stage_rows
from claimsift.operators.curation import extract_patient_records
from claimsift.operators.flagging import FLAG_KEY, FLAGGING_INPUT_COLUMNS, build_flags
from claimsift.operators.joins import lookup_join
from claimsift.plans.inputs import DEFAULT_PREVIOUS_RUN, Inputs
from claimsift.reporting import MetricRows, report
from claimsift.schemas import AMOUNT, NUMBERED_STAGE
from claimsift.sources.batch_tables import AppendTable, KeyedTable
from claimsift.sources.deliveries import split_by_arrival
from claimsift.workspace import materialize, new_scratch_path


class CurrentAlerts:
    """The latest alert per claim and rule, regardless of the order in which loads arrive."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = KeyedTable(
            spark,
            f"{output_dir}/current_alerts",
            "claimid string, flag_type string, provider string, risk_score double, "
            "fraud_score double, scored_at timestamp, loaded_at timestamp, "
            "first_loaded_at timestamp, is_open boolean",
            FLAG_KEY,
        )

    def apply(self, batch_id: int, stage: DataFrame) -> None:
        incoming = merges.select_alert_versions(stage)
        existing = self.table.rows_for(incoming.select(*FLAG_KEY)).drop("is_open")
        self.table.upsert(
            batch_id, merges.get_latest_alerts(incoming.unionByName(existing))
        )


class CurrentClaims:
    """The latest version per claim ID. Claims without an ID are quarantined."""

    def __init__(self, spark: SparkSession, output_dir: str):
        version_schema = (
            "claimid string, claim_type string, provider string, beneid string, "
            "claimstartdt date, claimenddt date, amount double, received_at timestamp"
        )
        self.table = KeyedTable(
            spark,
            f"{output_dir}/current_claims",
            f"{version_schema}, first_received_at timestamp, amount_changed boolean",
            ["claimid"],
        )
        self.without_id = AppendTable(
            spark,
            f"{output_dir}/claims_without_id",
            f"{version_schema}, delivery string",
        )

    def apply(
        self, batch_id: int, claims: DataFrame, delivery: Column | str | None = None
    ) -> None:
        """Merge a batch. Rows without an ID cannot be deduplicated, so they are quarantined once
        per ``delivery``, which is a name or a column of names and defaults to the batch name.
        """
        delivery_name = F.lit(
            f"batch {batch_id}" if delivery is None else delivery
        ).cast("string")
        missing_id = claims.filter(F.col("claimid").isNull()).withColumnRenamed(
            AMOUNT, "amount"
        )
        seen = self.without_id.read().select("delivery").distinct()
        unseen = lookup_join(
            missing_id.withColumn("delivery", delivery_name), seen, ["delivery"], "anti"
        )
        self.without_id.append(batch_id, unseen)
        incoming = merges.select_claim_versions(claims)
        existing = self.table.rows_for(incoming.select("claimid"))
        self.table.upsert(
            batch_id, merges.get_latest_claims(incoming.unionByName(existing))
        )


class PatientHistory:
    """SCD Type 2 history of each patient's scoring attributes.

    Batches must arrive in ``received_at`` order, with equal timestamps in the same batch.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = KeyedTable(
            spark,
            f"{output_dir}/patient_history",
            "beneid string, valid_from timestamp, valid_to timestamp, dob date, dod date, "
            "chronic_condition_count int",
            ["beneid", "valid_from"],
        )

    def apply(self, batch_id: int, beneficiaries: DataFrame) -> None:
        records = extract_patient_records(beneficiaries)
        current = self.table.rows_for(records.select("beneid")).filter(
            F.col("valid_to").isNull()
        )
        self.table.upsert(batch_id, patients.compute_scd2_changes(current, records))


class AmountBaselines:
    """Abnormal-amount rule statistics as of each delivery day. Batches must contain whole days."""

    FIGURES = ("new_claims", "total_claims", "mean_amt", "std_amt")

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = KeyedTable(
            spark,
            f"{output_dir}/amount_baselines",
            f"{baselines.DAILY_SUMMARY_SCHEMA}, total_claims long, mean_amt double, std_amt double",
            baselines.DAY_KEY,
        )

    def apply(self, batch_id: int, claims: DataFrame) -> None:
        incoming = materialize(baselines.compute_daily_summaries(claims))
        other_days = (
            self.table.read()
            .select(*incoming.columns)
            .join(incoming, baselines.DAY_KEY, "anti")
        )
        self.table.upsert(
            batch_id,
            baselines.compute_running_baselines(other_days.unionByName(incoming)),
        )


class DeduplicatedStage:
    """A stage table that keeps each (claim, rule) pair from the first load that contains it."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.table = AppendTable(spark, f"{output_dir}/once_only_stage", NUMBERED_STAGE)

    def apply(self, load_no: int, scored: DataFrame) -> MetricRows:
        """Append the new rows in ``scored`` and report the appended and skipped row counts."""
        incoming = materialize(build_stage_rows(scored))
        appended = 0
        if load_no not in self.table.batches():
            new_rows = incoming.join(self.table.read(), FLAG_KEY, "anti")
            audit_columns = {
                "loaded_at": F.current_timestamp(),
                "load_no": F.lit(load_no),
            }
            self.table.append(load_no, new_rows.withColumns(audit_columns))
            appended = self.table.read_batches([load_no]).count()
        metrics = {
            "load_no": load_no,
            "appended": appended,
            "skipped": incoming.count() - appended,
        }
        return report("stage load", [metrics])


def upsert_current_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest alert per claim and rule as loads bring newer scores."""
    current = CurrentAlerts(
        spark, output_dir or new_scratch_path(spark, "current-alerts")
    )
    return _backfill(
        current, split_by_arrival(Inputs(spark, data_dir).stage, "loaded_at")
    )


def merge_claim_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest version of each claim, so corrections do not look like double billing."""
    current = CurrentClaims(
        spark, output_dir or new_scratch_path(spark, "current-claims")
    )
    batches = split_by_arrival(Inputs(spark, data_dir).claims, "received_at")
    return _backfill(current, batches, delivery=to_utc_date("received_at"))


def merge_beneficiary_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each patient's scoring attributes."""
    history = PatientHistory(
        spark, output_dir or new_scratch_path(spark, "patient-history")
    )
    return _backfill(
        history, split_by_arrival(Inputs(spark, data_dir).beneficiaries, "received_at")
    )


def update_amount_baselines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each claim type's mean and standard deviation without rereading old claims."""
    target = AmountBaselines(spark, output_dir or new_scratch_path(spark, "baselines"))
    daily_stats = _backfill(
        target, split_by_arrival(Inputs(spark, data_dir).claims, "received_at")
    )
    return daily_stats.select(*baselines.DAY_KEY, *target.FIGURES)


def load_alert_stage_once(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_run: datetime = DEFAULT_PREVIOUS_RUN,
) -> DataFrame:
    """Load a previous and a current full run without staging any (claim, rule) pair twice."""
    stage = DeduplicatedStage(spark, output_dir or new_scratch_path(spark, "load-once"))
    inputs = Inputs(spark, data_dir)
    curated = inputs.stored_curated([*FLAGGING_INPUT_COLUMNS, "received_at"])
    stage.apply(
        1,
        score(
            build_flags(curated.filter(F.col("received_at") < earlier_run)),
            inputs.model,
        ),
    )
    stage.apply(2, score(build_flags(curated), inputs.model))
    output_columns = [
        *FLAG_KEY,
        "provider",
        AMOUNT,
        "risk_score",
        "fraud_score",
        "load_no",
    ]
    return stage.table.read().select(*output_columns)


def enrich_claims_as_of_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each claim to the patient record as of its arrival time, without join fan-out."""
    inputs = Inputs(spark, data_dir)
    return patients.join_patients_as_of_arrival(inputs.claims, inputs.beneficiaries)


def _backfill(
    target: CurrentAlerts | CurrentClaims | PatientHistory | AmountBaselines,
    batches: Sequence[DataFrame],
    **options: Column,
) -> DataFrame:
    """Apply ``batches`` after the last committed batch of ``target`` and return its rows."""
    for batch_id, batch in enumerate(batches, start=target.table.next_batch_id()):
        target.apply(batch_id, batch, **options)
    return target.table.read()
