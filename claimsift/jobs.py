"""Job registry for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimsift.plans import (
    curated_layer,
    daily_run,
    data_quality,
    detection,
    estimates,
    ingestion,
    modelling,
    reports,
    rule_checks,
    upkeep,
)
from claimsift.streaming import alerts, intake, rules
from claimsift.streaming.job import StreamJob

_JOB_MODULES = (
    daily_run,
    ingestion,
    data_quality,
    curated_layer,
    rule_checks,
    detection,
    reports,
    upkeep,
    estimates,
    modelling,
    intake,
    rules,
    alerts,
)

# A job is a public function in these modules whose first parameters are ``spark`` and ``data_dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

STREAMS: dict[str, type[StreamJob]] = {
    job.name: job
    for job in (
        intake.NewFiles,
        intake.NewClaims,
        intake.LandedFiles,
        intake.HighRiskClaims,
        rules.DuplicateClaims,
        rules.AbnormalAmounts,
        rules.ProviderWindows,
        rules.VisitsDuringStays,
        alerts.StageToAlerts,
        alerts.FirstAlerts,
        alerts.SummaryReport,
        alerts.TaskIntervals,
        alerts.ProviderCases,
    )
}


def describe_job(job: Callable) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
