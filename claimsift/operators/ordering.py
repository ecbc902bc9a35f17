"""Order-dependent operations on groups that may be too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsift.workspace import is_broadcastable, materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task sends at most ``limit``
    rows per group (see ``spark.sql.optimizer.windowGroupLimitThreshold``).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def with_cumulative_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_col: str,
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add ``<value_col>_before`` and ``<value_col>_overall``: ``value_col`` aggregated over the
    preceding rows of the group (null for its first row) and over the whole group.

    ``agg_func`` must be ``sum``, ``min`` or ``max``. Input above the broadcast threshold is evenly
    range-partitioned. Each partition is scanned independently, starting from an extra carry row
    that holds the aggregate of the preceding partitions, so no task has to process a whole group.
    """
    before_col = f"{value_col}_before"
    overall_col = f"{value_col}_overall"

    def prefix_scan(
        input_df: DataFrame,
        partition_cols: Sequence[str],
        sort_cols: Sequence[Column | str],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return input_df.withColumns(
            {
                before_col: agg_func(value_col).over(preceding_frame),
                overall_col: agg_func(overall_col).over(full_frame),
            }
        )

    if is_broadcastable(df):
        return prefix_scan(df.withColumn(overall_col, F.col(value_col)), keys, order_by)

    # Break ties on the source partition ID so that rows with equal sort keys can also be split.
    partitioned = df.withColumn("_slice", F.spark_partition_id())
    partitioned = partitioned.repartitionByRange(*keys, *order_by, "_slice")
    sliced = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))

    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        agg_func(value_col).alias(value_col)
    )
    carry_rows = prefix_scan(
        slice_totals.withColumn(overall_col, F.col(value_col)), keys, ["_slice"]
    ).select(
        *keys,
        "_slice",
        F.col(before_col).alias(value_col),
        overall_col,
        F.lit(True).alias("_leads"),
    )
    with_carry = sliced.unionByName(carry_rows, allowMissingColumns=True)
    scanned = prefix_scan(with_carry, [*keys, "_slice"], [F.desc("_leads"), *order_by])
    return scanned.filter(F.col("_leads").isNull()).drop("_slice", "_leads")


def compute_exact_medians(
    counts: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact median of ``value_col`` per group as ``output_col``.

    The ``count`` column holds each row's frequency. The median of an even number of values is the
    mean of the middle two.
    """
    cumulative = with_cumulative_aggregates(counts, keys, [value_col], "count")
    offset = F.coalesce("count_before", F.lit(0))
    group_size = F.col("count_overall")
    middle_rows = cumulative.filter(
        (2 * offset <= group_size) & (2 * (offset + F.col("count")) >= group_size)
    )
    return middle_rows.groupBy(*keys).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias(output_col)
    )
