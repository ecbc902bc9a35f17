"""Jobs that backfill, query and compact individual partitions of the curated layer."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.dates import to_utc_date
from claimsift.functions.numbers import total
from claimsift.operators.curation import with_claim_month
from claimsift.plans.inputs import DEFAULT_PREVIOUS_RUN, Inputs
from claimsift.schemas import AMOUNT, INPATIENT
from claimsift.sources.layers import CURATED_LAYER, TARGET_FILE_BYTES
from claimsift.workspace import materialize, new_scratch_path

_PARTITION_COLUMNS = list(CURATED_LAYER.folders)
_MAX_CONCURRENT_APPENDS = 4


def backfill_late_claims(inputs: Inputs, lake_dir: str, since: datetime) -> DataFrame:
    """Overwrite partitions with claims received at or after ``since`` and return their keys.

    Partitions are rebuilt from the raw claims rather than appended to, so this is idempotent.
    """
    claims = with_claim_month(inputs.claims)
    affected_partitions = materialize(
        claims.filter(F.col("received_at") >= since)
        .select(*_PARTITION_COLUMNS)
        .distinct()
    )
    # Small enough to broadcast (two rows per month). The struct join key also matches null months.
    partition_keys = F.broadcast(
        affected_partitions.select(F.struct(*_PARTITION_COLUMNS).alias("folder"))
    )
    affected_claims = claims.join(
        partition_keys, F.struct(*_PARTITION_COLUMNS) == F.col("folder"), "semi"
    )
    CURATED_LAYER.replace_folders(inputs.curate(affected_claims), lake_dir)
    return affected_partitions


def summarize_provider_months(
    curated: DataFrame, claim_type: str, year: int, months: range
) -> DataFrame:
    """Aggregate claims, patients, total amount and mean length of stay per provider and month.

    Partition pruning limits the scan to the requested claim type, year and months.
    """
    filtered = curated.filter(
        (F.col("claim_type") == claim_type)
        & (F.col("claim_year") == year)
        & F.col("claim_month").isin(*months)
    )
    return filtered.groupBy("provider", "claim_month").agg(
        F.count("*").alias("claim_rows"),
        F.count_distinct("beneid").alias("unique_patients"),
        F.sum(AMOUNT).alias("total_amount"),
        F.avg("los_days").alias("avg_los_days"),
    )


def reprocess_touched_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earlier_run: datetime = DEFAULT_PREVIOUS_RUN,
) -> DataFrame:
    """Write the layer as of ``earlier_run``, backfill it and compare row counts per partition."""
    lake_dir = output_dir or new_scratch_path(spark, "reprocess")
    inputs = Inputs(spark, data_dir)
    historical_claims = inputs.claims.filter(F.col("received_at") < earlier_run)
    CURATED_LAYER.replace(inputs.curate(historical_claims), lake_dir)
    by_partition = CURATED_LAYER.read(spark, lake_dir).groupBy(*_PARTITION_COLUMNS)
    counts_before = materialize(by_partition.agg(F.count("*").alias("rows_before")))

    rewritten_partitions = backfill_late_claims(
        inputs, lake_dir, earlier_run
    ).withColumn("rewritten", F.lit(True))

    rows_after = CURATED_LAYER.read(spark, lake_dir).select(
        *_PARTITION_COLUMNS, AMOUNT, F.lit(1).alias("rows_after")
    )
    combined = rows_after.unionByName(counts_before, allowMissingColumns=True)
    return (
        combined.unionByName(rewritten_partitions, allowMissingColumns=True)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            total("rows_before").alias("rows_before"),
            total("rows_after").alias("rows_after"),
            total(AMOUNT).alias("total_amount"),
            (F.count("rewritten") > 0).alias("rewritten"),
        )
    )


def read_curated_quarter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    claim_type: str = INPATIENT,
    year: int = 2024,
    quarter: int = 2,
) -> DataFrame:
    """Write the curated layer and summarize the partitions for one quarter and claim type."""
    lake_dir = output_dir or new_scratch_path(spark, "quarter")
    CURATED_LAYER.replace(Inputs(spark, data_dir).curated, lake_dir)
    months = range(3 * quarter - 2, 3 * quarter + 1)
    return summarize_provider_months(
        CURATED_LAYER.read(spark, lake_dir), claim_type, year, months
    )


def compact_curated_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Append one batch per arrival month, compact small files and return per-partition stats."""
    lake_dir = output_dir or new_scratch_path(spark, "compact")
    arrival_month = F.trunc(to_utc_date("received_at"), "month")
    curated = materialize(
        Inputs(spark, data_dir).curated.withColumn("arrival", arrival_month),
        ["arrival"],
    )

    def append_batch(month: date | None) -> None:
        batch = curated.filter(F.col("arrival").eqNullSafe(month))
        CURATED_LAYER.add_batch(
            CURATED_LAYER.arrange(batch), lake_dir, f"arrived-{month}"
        )

    partition_appends = materialize(
        curated.select(*_PARTITION_COLUMNS, "arrival").distinct()
    )
    with ThreadPoolExecutor(_MAX_CONCURRENT_APPENDS) as pool:
        list(
            pool.map(
                append_batch,
                [
                    month
                    for (month,) in partition_appends.select("arrival")
                    .distinct()
                    .collect()
                ],
            )
        )

    compaction_stats = CURATED_LAYER.compact(spark, lake_dir, target_bytes)

    combined = CURATED_LAYER.read(spark, lake_dir).select(
        *_PARTITION_COLUMNS, AMOUNT, "_metadata.file_path"
    )
    for df in (partition_appends.withColumn("appended", F.lit(True)), compaction_stats):
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.groupBy(*_PARTITION_COLUMNS).agg(
        F.count("appended").alias("append_count"),
        F.max("files").alias("files_before"),
        F.max("bytes").alias("bytes_before"),
        F.count_distinct("file_path").alias("files_after"),
        F.max("rewritten").alias("rewritten"),
        F.count("file_path").alias("claim_rows"),
        total(AMOUNT).alias("total_amount"),
    )
