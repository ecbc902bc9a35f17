"""Streaming jobs that apply the fraud rules to claims as they arrive.

Deliveries must arrive in ``received_at`` order. State that never expires is stored in Parquet
tables, and each batch reads only the part it can affect.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.dates import to_utc_date, window_start
from claimsift.functions.numbers import zero_if_null, z_score
from claimsift.operators import baselines, stays
from claimsift.operators.duplicates import find_subsequent_claims
from claimsift.operators.joins import lookup_join, pair_join, prefilter_by_bitmap
from claimsift.operators.ordering import top_per_group
from claimsift.operators.rules import ABNORMAL, DEFAULT_THRESHOLDS
from claimsift.schemas import AMOUNT, INPATIENT, SERVICE_KEY
from claimsift.sources.batch_tables import AppendTable, BatchHistory, KeyedTable
from claimsift.streaming.job import ClaimStreamJob
from claimsift.workspace import materialize


class DuplicateClaims(ClaimStreamJob):
    """Flags claims for a service that was already billed, with no time limit.

    Billing history is partitioned by service month, so each batch reads only the months it covers
    and shuffles only the bills for its own services. Claims with the same ``received_at`` must
    arrive in the same batch.
    """

    name = "duplicate_claims"
    _BILL = (
        f"provider string, beneid string, {AMOUNT} double, claimstartdt date, "
        "claimid string, received_at timestamp"
    )

    @cached_property
    def bills(self) -> BatchHistory:
        schema = f"{self._BILL}, service_month date"
        return BatchHistory(
            self.spark, self.path("billed_services"), schema, ["service_month"]
        )

    @cached_property
    def duplicates(self) -> AppendTable:
        schema = (
            f"{self._BILL}, original_claimid string, original_received_at timestamp"
        )
        return AppendTable(self.spark, self.path("duplicate_claims"), schema)

    def apply(self, claims: DataFrame, batch_id: int) -> None:
        valid_claims = claims.select(*SERVICE_KEY, "claimid", "received_at").dropna()
        bills = valid_claims.groupBy(*SERVICE_KEY, "claimid").agg(
            F.min("received_at").alias("received_at")
        )
        month = F.trunc("claimstartdt", "month")
        new_bills = self.bills.add(batch_id, bills.withColumn("service_month", month))
        duplicates = find_subsequent_claims(self._rival_bills(new_bills, batch_id))
        self.duplicates.append(
            batch_id, duplicates.filter(F.col("added_in") == batch_id)
        )

    def result(self) -> DataFrame:
        return self.duplicates.read().withColumnRenamed(AMOUNT, "amount")

    def _rival_bills(self, new_bills: DataFrame, batch_id: int) -> DataFrame:
        """Return each claim's first bill for this batch's services, plus bitmap false positives."""
        months = [
            month for (month,) in new_bills.select("service_month").distinct().collect()
        ]
        history = self.bills.through(batch_id).filter(
            F.col("service_month").isin(months)
        )
        min_exprs = [F.min(name).alias(name) for name in ("received_at", "added_in")]
        candidates = prefilter_by_bitmap(history, new_bills.select(*SERVICE_KEY))
        return materialize(candidates.groupBy(*SERVICE_KEY, "claimid").agg(*min_exprs))


class AbnormalAmounts(ClaimStreamJob):
    """Scores each claim against the amounts received on earlier days, so results never change."""

    name = "abnormal_amounts"
    limits = DEFAULT_THRESHOLDS

    @cached_property
    def summaries(self) -> AppendTable:
        return AppendTable(
            self.spark, self.path("daily_amounts"), baselines.DAILY_SUMMARY_SCHEMA
        )

    @cached_property
    def flags(self) -> AppendTable:
        return AppendTable(
            self.spark,
            self.path("abnormal_amounts"),
            "claimid string, claim_type string, provider string, received_at timestamp, "
            "amount double, baseline_claims long, z_score double",
        )

    def apply(self, claims: DataFrame, batch_id: int) -> None:
        self.summaries.append(batch_id, baselines.compute_daily_summaries(claims))
        prior_baselines = baselines.compute_running_baselines(
            self.summaries.read(), include_day=False
        )
        # Small enough to broadcast: one row per claim type and calendar day.
        prior_baselines = F.broadcast(prior_baselines.dropDuplicates(baselines.DAY_KEY))
        dated_claims = claims.withColumn("delivery_date", to_utc_date("received_at"))
        scored_claims = dated_claims.join(
            prior_baselines, baselines.DAY_KEY
        ).withColumns(
            {
                "amount": F.col(AMOUNT),
                "baseline_claims": F.col("total_claims"),
                "z_score": z_score(AMOUNT, "mean_amt", "std_amt"),
            }
        )
        self.flags.append(
            batch_id, scored_claims.filter(self.limits.exceeded(ABNORMAL))
        )

    def result(self) -> DataFrame:
        return self.flags.read()


class ProviderWindows(ClaimStreamJob):
    """Reports when a provider exceeds the claim limit in a tumbling window.

    Lateness is based on each claim's received date rather than a watermark, so counts do not depend
    on how deliveries are batched. Claims past the allowed lateness go to a separate table. Closed
    windows are not read again.
    """

    name = "provider_windows"
    limits = DEFAULT_THRESHOLDS
    late_days = 90
    _KEY = ["provider", "window_start"]

    @cached_property
    def windows(self) -> KeyedTable:
        schema = "provider string, window_start date, claims_in_window long, crossed_at timestamp"
        return KeyedTable(self.spark, self.path("provider_windows"), schema, self._KEY)

    @cached_property
    def too_late(self) -> AppendTable:
        schema = (
            "claimid string, provider string, claimstartdt date, received_at timestamp"
        )
        return AppendTable(self.spark, self.path("too_late_claims"), schema)

    def apply(self, claims: DataFrame, batch_id: int) -> None:
        days = self.limits.window_days
        valid_claims = claims.select(*self.too_late.schema.names).dropna()
        windowed_claims = valid_claims.withColumn(
            "window_start", window_start("claimstartdt", days)
        )
        is_on_time = (
            F.datediff(to_utc_date("received_at"), "window_start")
            < days + self.late_days
        )
        self.too_late.append(batch_id, windowed_claims.filter(~is_on_time))

        on_time_claims = windowed_claims.filter(is_on_time)
        batch_counts = materialize(on_time_claims.groupBy(*self._KEY).count())
        min_window_start = batch_counts.agg(F.min("window_start")).first()[0]
        prior_state = self.windows.read(
            F.col("window_start") >= F.lit(min_window_start)
        )
        self.windows.upsert(
            batch_id, self._advance(prior_state, batch_counts, on_time_claims)
        )

    def result(self) -> DataFrame:
        return self.windows.read(F.col("crossed_at").isNotNull())

    def _advance(
        self, prior_state: DataFrame, batch_counts: DataFrame, claims: DataFrame
    ) -> DataFrame:
        """Return the windows updated by a batch, ranking claims only where it crosses the limit."""
        limit = self.limits.peak_claims
        prior_count = zero_if_null("claims_in_window")
        affected = batch_counts.join(prior_state, self._KEY, "left").withColumn(
            "missing", limit + 1 - prior_count
        )
        crossing_windows = affected.filter("missing BETWEEN 1 AND count").select(
            *self._KEY, "missing"
        )
        candidates = lookup_join(claims, crossing_windows, self._KEY)
        ranked_claims = top_per_group(
            candidates, self._KEY, ["received_at"], limit + 1, "place"
        )
        crossing_times = ranked_claims.filter("place = missing").select(
            *self._KEY, "received_at"
        )
        return affected.join(crossing_times, self._KEY, "left").select(
            *self._KEY,
            (prior_count + F.col("count")).alias("claims_in_window"),
            F.coalesce("crossed_at", "received_at").alias("crossed_at"),
        )


class VisitsDuringStays(ClaimStreamJob):
    """Incrementally joins visits to hospital stays, regardless of which side arrives first.

    Both sides are stored in history tables. New rows are joined on patient and date bin to stored
    rows received within ``max_hours_apart`` of them. History never expires, so matches are found
    no matter how far out of order rows arrive.
    """

    name = "visits_during_stays"
    needs_order = False
    max_hours_apart = 90 * 24

    @cached_property
    def visits(self) -> BatchHistory:
        schema = "visit_claimid string, visit_date date, visit_received_at timestamp"
        return BatchHistory(
            self.spark, self.path("visits"), f"beneid string, slot long, {schema}"
        )

    @cached_property
    def stays(self) -> BatchHistory:
        date_fields = "admissiondt date, dischargedt date"
        schema = f"stay_claimid string, {date_fields}, stay_received_at timestamp"
        return BatchHistory(
            self.spark, self.path("stays"), f"beneid string, slot long, {schema}"
        )

    @cached_property
    def matches(self) -> AppendTable:
        schema = "visit_claimid string, stay_claimid string, visit_date date, matched_at timestamp"
        return AppendTable(self.spark, self.path(self.name), f"beneid string, {schema}")

    def apply(self, claims: DataFrame, batch_id: int) -> None:
        valid_claims = claims.dropna(subset="beneid")
        is_stay = F.col("claim_type") == INPATIENT
        new_visits = self.visits.add(
            batch_id, stays.bin_visits(valid_claims.filter(~is_stay))
        )
        new_stays = self.stays.add(
            batch_id, stays.bin_stays(valid_claims.filter(is_stay))
        )
        pairs = self._pairs(new_visits, "visit", self.stays.through(batch_id), "stay")
        if batch_id:
            prior_visits = self.visits.through(batch_id - 1)
            pairs = pairs.unionByName(
                self._pairs(new_stays, "stay", prior_visits, "visit")
            )
        matched_at = F.greatest("visit_received_at", "stay_received_at")
        self.matches.append(batch_id, pairs.withColumn("matched_at", matched_at))

    def result(self) -> DataFrame:
        return self.matches.read()

    def _pairs(
        self, batch_df: DataFrame, side: str, history: DataFrame, other_side: str
    ) -> DataFrame:
        """Join one side's new rows to the other side's history and return the matches."""
        max_gap_micros = self.max_hours_apart * 3_600_000_000
        received_micros = F.unix_micros(f"{side}_received_at")
        other_ts = F.col(f"{other_side}_received_at")
        bounds = batch_df.agg(
            F.min(received_micros) - max_gap_micros,
            F.max(received_micros) + max_gap_micros,
        ).first()
        in_range = history.filter(
            other_ts.between(*(F.timestamp_micros(F.lit(bound)) for bound in bounds))
        )
        candidates = prefilter_by_bitmap(
            in_range.drop("added_in"), batch_df.select(*stays.BIN_JOIN_KEY)
        )
        pairs = pair_join(batch_df, candidates, stays.BIN_JOIN_KEY).filter(
            stays.is_visit_during_stay()
        )
        return pairs.filter(
            F.abs(received_micros - F.unix_micros(other_ts)) <= max_gap_micros
        )


def stream_duplicate_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag claims for an already billed service in the same run that ingests them."""
    return DuplicateClaims.backfill(spark, data_dir, output_dir)


def stream_abnormal_amounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag abnormal claim amounts on arrival, using earlier delivery dates as the baseline."""
    return AbnormalAmounts.backfill(spark, data_dir, output_dir)


def stream_provider_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report when a provider exceeds 50 claims in a 30-day window, allowing 90 days of lateness."""
    return ProviderWindows.backfill(spark, data_dir, output_dir)


def stream_visits_during_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect office visits billed during a hospital stay as soon as both claims have arrived."""
    return VisitsDuringStays.backfill(spark, data_dir, output_dir)
