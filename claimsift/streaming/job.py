"""Base classes for streaming jobs: checkpointing, triggers and backfill."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimsift.operators.curation import unify_claims
from claimsift.reporting import MetricRows, report
from claimsift.session import default_settings
from claimsift.sources import files
from claimsift.sources.deliveries import BACKFILL_STEPS, build_arrival_filters
from claimsift.sources.tables import (
    CLAIM_FEEDS,
    read_files,
    read_table,
    stream_raw_files,
    stream_table,
    table_path,
)
from claimsift.workspace import intermediates, new_scratch_path

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Query defaults, applied unless the session overrides them or uses a different state store.
_STATE_DEFAULTS = {
    # Keep state off-heap and upload only the changelog for each batch.
    _STATE_STORE: _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No job uses a watermark, so empty micro-batches would have no effect.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """Streams ``tables`` from ``source_dir`` and maintains a result in ``output_dir``.

    The checkpoint is stored next to the result, so a job recreated on the same directories resumes
    where it stopped. Lookup tables are read from ``lookup_dir``, which defaults to ``source_dir``.

    Late rows are never dropped. Jobs with ``needs_order`` expect rows to arrive ordered by the
    ``arrival`` column and process a backlog as one batch; other jobs use size-limited batches.
    """

    name: ClassVar[str]
    tables: ClassVar[tuple[str, ...]]
    arrival: ClassVar[str] = "received_at"
    needs_order: ClassVar[bool] = True
    batch_bytes: ClassVar[int] = 256 << 30

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        output_dir: str,
        lookup_dir: str | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.output_dir = output_dir
        self.lookup_dir = lookup_dir or source_dir

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    @property
    def source_options(self) -> dict[str, str]:
        return {} if self.needs_order else {"maxBytesPerTrigger": str(self.batch_bytes)}

    def stream(self, table: str) -> DataFrame:
        return stream_table(self.spark, self.source_dir, table, **self.source_options)

    def lookup(self, table: str) -> DataFrame:
        return read_table(self.spark, self.lookup_dir, table)

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    @property
    def checkpoint(self) -> str:
        return self.path(f"checkpoints/{self.name}")

    def start(self, every: str = "10 minutes") -> StreamingQuery:
        """Start the query in the background. Triggers with no new files write nothing."""
        return self._start(processingTime=every)

    def run_once(self) -> MetricRows:
        """Process all files not yet committed, then stop and report per-batch metrics."""
        query = self._start(availableNow=True)
        query.awaitTermination()
        batch_metrics = [
            {"batch": progress.batchId, "seconds": progress.batchDuration / 1000}
            for progress in query.recentProgress
            if "addBatch" in progress.durationMs
        ]
        return report(self.name, batch_metrics)

    @classmethod
    def backfill(
        cls,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        steps: int = BACKFILL_STEPS,
    ) -> DataFrame:
        """Replay stored tables through a new job in arrival order and return its result.

        Each step copies a date range, unchanged, to ``<output_dir>/inbox/<name>`` and resumes from
        the checkpoint. A job with that source directory continues where the backfill ended. Rows
        with a null arrival time are processed last, or rejected if the job requires ordered input.
        """
        output_dir = output_dir or new_scratch_path(spark, cls.name)
        job = cls(
            spark, f"{output_dir}/inbox/{cls.name}", output_dir, lookup_dir=data_dir
        )
        if files.exists(spark, job.source_dir):
            raise FileExistsError(
                f"{output_dir} has had a backfill; another would repeat rows."
            )
        sources = {name: read_table(spark, data_dir, name) for name in cls.tables}
        for predicate in build_arrival_filters(
            list(sources.values()), cls.arrival, steps, cls.needs_order
        ):
            for name, df in sources.items():
                df.filter(predicate).write.parquet(
                    table_path(job.source_dir, name), mode="append"
                )
            job.run_once()
        return job.result()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self.writer().option("checkpointLocation", self.checkpoint)
        uses_rocksdb = self.spark.conf.get(_STATE_STORE, _ROCKSDB) == _ROCKSDB
        with default_settings(self.spark, _STATE_DEFAULTS if uses_rocksdb else {}):
            return writer.trigger(**trigger).start()


class ClaimStreamJob(StreamJob):
    """Base class for jobs that read the two claim feeds, in Parquet or CSV format.

    The stream carries only the paths of new files, which are then loaded with the batch reader.
    Column name spelling can therefore vary by file, and a missing column fails the batch.
    """

    tables = CLAIM_FEEDS

    @abstractmethod
    def apply(self, claims: DataFrame, batch_id: int) -> None:
        """Process a batch of typed claims and write the output. Must be idempotent."""

    def writer(self) -> DataStreamWriter:
        inpatient_files, outpatient_files = (
            stream_raw_files(self.spark, self.source_dir, name, **self.source_options)
            for name in self.tables
        )
        return foreach_batch(inpatient_files.union(outpatient_files), self.apply_files)

    def apply_files(self, new_files: DataFrame, batch_id: int) -> None:
        # Safe to collect: Spark's file source already holds this list on the driver.
        file_rows, feeds = new_files.collect(), []
        for name in self.tables:
            paths = [file.path for file in file_rows if file.table == name]
            feeds.append(
                read_files(self.spark, self.source_dir, name, paths, stamped=True)
            )
        self.apply(unify_claims(*feeds), batch_id)


class StageStreamJob(StreamJob):
    """Base class for jobs that read the stage table."""

    tables = ("fraud_alerts_stage",)
    arrival = "loaded_at"

    def stage(self) -> DataFrame:
        return self.stream("fraud_alerts_stage")


def foreach_batch(
    stream: DataFrame, batch_fn: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` on each batch, then deletes intermediate data."""

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with intermediates():
            batch_fn(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_with_cleanup)


def advance_state(batch_df: DataFrame) -> None:
    """Update state for a batch whose output is already written, e.g. after a crash before commit.

    Spark updates the state store only when the batch's rows are consumed.
    """
    batch_df.write.format("noop").mode("append").save()
