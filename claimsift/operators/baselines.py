"""Running mean and standard deviation of claim amounts, built from mergeable daily summaries.

Summaries are merged with the pairwise update of Chan, Golub and LeVeque (1979). It adds only
non-negative terms, avoiding the precision loss of the naive sum-of-squares formula.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsift.functions.dates import to_utc_date
from claimsift.functions.numbers import zero_if_null
from claimsift.schemas import AMOUNT

DAY_KEY = ["claim_type", "delivery_date"]
DAILY_SUMMARY_SCHEMA = (
    "claim_type string, delivery_date date, new_claims long, "
    "day_mean double, day_squares double, day_least double, day_greatest double"
)


def compute_daily_summaries(claims: DataFrame) -> DataFrame:
    """Compute count, mean, sum of squared deviations, min and max per claim type and delivery date."""
    return claims.groupBy(
        "claim_type", to_utc_date("received_at").alias("delivery_date")
    ).agg(
        F.count("*").alias("new_claims"),
        F.avg(AMOUNT).alias("day_mean"),
        (F.var_pop(AMOUNT) * F.count("*")).alias("day_squares"),
        F.min(AMOUNT).alias("day_least"),
        F.max(AMOUNT).alias("day_greatest"),
    )


def compute_running_baselines(
    summaries: DataFrame, include_day: bool = True
) -> DataFrame:
    """Add cumulative ``total_claims``, ``mean_amt`` and ``std_amt`` per claim type.

    The current day is included only if ``include_day`` is true. A day may have several summaries.
    The window runs over these summaries, never over individual claims.
    """
    day_window = Window.partitionBy("claim_type").orderBy("day_number")
    count = F.col("new_claims")
    mean = F.col("day_mean")
    with_day_number = summaries.withColumn("day_number", F.unix_date("delivery_date"))

    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_count = F.sum(count).over(preceding_window)
    delta = mean - F.sum(count * mean).over(preceding_window) / prior_count
    correction = delta * delta * count * prior_count / (count + prior_count)
    increments = with_day_number.withColumn(
        "added_squares", F.col("day_squares") + zero_if_null(correction)
    )

    running_window = day_window.rangeBetween(
        Window.unboundedPreceding, 0 if include_day else -1
    )
    running_count = F.sum(count).over(running_window)
    has_variance = F.min("day_least").over(running_window) < F.max("day_greatest").over(
        running_window
    )
    stddev = F.sqrt(
        F.try_divide(F.sum("added_squares").over(running_window), running_count - 1)
    )
    baseline_cols = {
        "total_claims": running_count,
        "mean_amt": F.sum(count * mean).over(running_window) / running_count,
        "std_amt": F.when(has_variance, stddev).when(running_count > 1, 0.0),
    }
    return increments.withColumns(baseline_cols).drop("day_number", "added_squares")
