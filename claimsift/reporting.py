"""Summary metrics that a job reports alongside its result."""

import json
import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

log = logging.getLogger("claimsift")

MetricRows = list[dict]


def report(title: str, metrics: DataFrame | Iterable[Mapping]) -> MetricRows:
    """Log and return a small set of metric rows, such as one per check or per rule."""
    if isinstance(metrics, DataFrame):
        metrics = [row.asDict() for row in metrics.collect()]
    rows = [dict(row) for row in metrics]
    log.info("%s: %s", title, json.dumps(rows, default=str))
    return rows
