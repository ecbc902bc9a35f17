"""Split historical data into batches by arrival time to backfill incremental jobs."""

from collections.abc import Sequence
from datetime import UTC, datetime, time, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.functions.dates import to_utc_date

BACKFILL_STEPS = 3


class MissingArrivalTimeError(ValueError):
    """Raised when rows lack the arrival timestamp that a job orders them by."""


def build_arrival_filters(
    tables: Sequence[DataFrame],
    arrival_col: str,
    steps: int,
    require_timestamps: bool = True,
) -> list[Column]:
    """Build ordered filters on ``arrival_col`` for up to ``steps`` even ranges of whole UTC days.

    At least one filter is returned, and every row matches exactly one. Rows with a null timestamp
    raise an error if ``require_timestamps`` is set, and otherwise match the last filter.
    """
    timestamps = reduce(
        DataFrame.union, [table.select(arrival_col) for table in tables]
    )
    min_date, max_date, null_count = timestamps.agg(
        to_utc_date(F.min(arrival_col)),
        to_utc_date(F.max(arrival_col)),
        F.count_if(F.isnull(arrival_col)),
    ).first()
    if null_count and require_timestamps:
        raise MissingArrivalTimeError(
            f"{null_count} rows have no {arrival_col}, and this job depends on it."
        )
    num_days = (max_date - min_date).days + 1 if min_date else 0
    offsets = sorted({num_days * step // steps for step in range(steps)} - {0})
    cutoffs = [
        datetime.combine(min_date + timedelta(offset), time(), UTC)
        for offset in offsets
    ]
    cutoff_filters = [
        F.isnotnull(arrival_col) & (F.col(arrival_col) < cutoff) for cutoff in cutoffs
    ]
    cumulative_filters = [F.lit(False), *cutoff_filters, F.lit(True)]
    return [
        ~before_start & before_end
        for before_start, before_end in pairwise(cumulative_filters)
    ]


def split_by_arrival(
    table: DataFrame, arrival_col: str, steps: int = BACKFILL_STEPS
) -> list[DataFrame]:
    """Split ``table`` into consecutive batches of whole days; raise on null arrival timestamps."""
    return [
        table.filter(predicate)
        for predicate in build_arrival_filters([table], arrival_col, steps)
    ]
