"""Job input tables and the layers derived from them, bypassing all quality gates."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from claimsift.models.scoring import score
from claimsift.models.store import ModelStore
from claimsift.models.trees import TreeModel
from claimsift.operators import curation
from claimsift.operators.alerts import is_alert
from claimsift.operators.flagging import FLAGGING_INPUT_COLUMNS, build_flags
from claimsift.sources.tables import read_table
from claimsift.workspace import materialize

# Default timestamp of the previous run, used by incremental and run-comparison jobs.
DEFAULT_PREVIOUS_RUN = datetime(2025, 1, 1, tzinfo=UTC)


class Inputs:
    """Lazy, memoized access to input tables and derived layers."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a raw input table, loading it on first access."""
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]

    @cached_property
    def claim_lines(self) -> DataFrame:
        """The union of the inpatient and outpatient feeds, with unparsed values."""
        return curation.union_feeds(
            self.table("raw_inpatient"), self.table("raw_outpatient")
        )

    @cached_property
    def claims(self) -> DataFrame:
        """Inpatient and outpatient claims parsed into typed columns."""
        return curation.parse_claim_lines(self.claim_lines)

    @property
    def beneficiaries(self) -> DataFrame:
        return self.table("raw_beneficiary")

    @property
    def labels(self) -> DataFrame:
        return self.table("raw_labels")

    @property
    def verdicts(self) -> DataFrame:
        """Fraud labels aggregated to one ``is_fraud`` value per labelled provider."""
        return curation.aggregate_provider_labels(self.labels)

    @property
    def stage(self) -> DataFrame:
        return self.table("fraud_alerts_stage")

    @property
    def alerts(self) -> DataFrame:
        """The staged rows whose score passes the alert threshold."""
        return self.stage.filter(is_alert())

    @cached_property
    def models(self) -> ModelStore:
        return ModelStore(self.table("model_trees"))

    @cached_property
    def model(self) -> TreeModel:
        """The active model in the model store."""
        return self.models.in_use()

    def curate(self, claims: DataFrame) -> DataFrame:
        """Curate the given claims using the full beneficiary and label tables."""
        return curation.curate(claims, self.beneficiaries, self.labels)

    @cached_property
    def curated(self) -> DataFrame:
        """Unmaterialized curated claims, for jobs that read them only once."""
        return self.curate(self.claims)

    def stored_curated(
        self, columns: Sequence[str] = FLAGGING_INPUT_COLUMNS
    ) -> DataFrame:
        """Materialize the selected curated columns so repeated reads do not recompute the joins."""
        return materialize(self.curated.select(*columns))

    @cached_property
    def flagged(self) -> DataFrame:
        return build_flags(self.stored_curated())

    @cached_property
    def scored(self) -> DataFrame:
        return score(self.flagged, self.model)
