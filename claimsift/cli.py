"""Find suspicious health-insurance claims: the daily run, single stages, jobs and streams."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from claimsift.jobs import JOBS, STREAMS, describe_job
from claimsift.models.store import add_model
from claimsift.models.trees import ModelUnavailable
from claimsift.models.xgboost_json import from_xgboost
from claimsift.operators.quality import QualityGateFailed
from claimsift.operators.rules import RuleThresholds
from claimsift.plans import stages
from claimsift.plans.daily_run import (
    FIRST_WAIT_SECONDS,
    StageFailed,
    run_all_stages,
    run_stages_into_database,
)
from claimsift.reporting import MetricRows, log
from claimsift.session import build_session
from claimsift.sources import files
from claimsift.sources.alert_tables import ALERTS_TABLE, AlertTables
from claimsift.sources.database import Database, StageExport
from claimsift.sources.deliveries import MissingArrivalTimeError
from claimsift.sources.layers import CURATED_LAYER, TARGET_FILE_BYTES
from claimsift.sources.tables import SchemaMismatchError, overwrite_table, table_path

_MAX_DISPLAY_ROWS = 20

# Errors with self-explanatory messages, logged without a traceback.
_EXPECTED_ERRORS = (
    QualityGateFailed,
    StageFailed,
    ModelUnavailable,
    SchemaMismatchError,
    MissingArrivalTimeError,
    FileExistsError,
    FileNotFoundError,
)

_PATH_ARG_HELP = {
    "data": "the input tables: a folder, or catalog:<database>",
    "lake": "the folder of the layers and the alert tables",
    "model": "the folder of the model_trees table",
    "source": "the folder in which the tables' new files land",
    "output": "the folder of the result and the checkpoint",
}

_LIMIT_ARG_HELP = {
    "occurrence_count": "claims for the same service",
    "z_score": "standard deviations from the claim type's mean amount",
    "peak_claims": "claims of one provider in a window",
    "window_days": "the length of that window",
    "any_window": "count every span of that length instead of fixed windows",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return 1 if a quality gate, stage or input validation fails."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for command, registry in (("job", JOBS), ("follow", STREAMS)):
            for name, job in registry.items():
                print(f"{command} {name}: {describe_job(job)}")
        return 0
    if args.command == "job":
        valid_options = list(inspect.signature(JOBS[args.name]).parameters)[2:]
        if unknown := _build_job_options(args).keys() - valid_options:
            parser.error(
                f"{args.name} takes {valid_options or 'no options'}, not {sorted(unknown)}"
            )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        _print_result(args.action(build_session(master=args.master), args))
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run all stages with retries, resuming an interrupted run, and show the report."""
    run_args = (
        args.data_dir,
        args.lake_dir,
        args.run_id,
        args.first_wait,
        _limits_from_args(args),
    )
    if args.database:
        run_stages_into_database(spark, *run_args, args.database)
        return StageExport(spark, args.database).summary()
    return run_all_stages(spark, *run_args)


def _curate(spark: SparkSession, args: Namespace) -> MetricRows:
    """Stage 1: unify and enrich the raw claims, run quality checks and write the result."""
    return stages.curate_stage(spark, args.data_dir, args.lake_dir)


def _flag(spark: SparkSession, args: Namespace) -> MetricRows:
    """Stage 2: apply the three rules to the curated layer."""
    return stages.flag_stage(spark, args.lake_dir, _limits_from_args(args))


def _score(spark: SparkSession, args: Namespace) -> MetricRows:
    """Stage 3: score the flagged layer with the saved model."""
    return stages.score_stage(spark, args.model_dir, args.lake_dir, args.model_name)


def _load(spark: SparkSession, args: Namespace) -> MetricRows:
    """Stage 4: append the flags that pass both thresholds to the staging table."""
    if args.database:
        return stages.export_stage(spark, args.lake_dir, args.database)
    return stages.load_stage(spark, args.lake_dir)


def _alert(spark: SparkSession, args: Namespace) -> MetricRows:
    """Stage 5: promote newly staged rows to the production alerts table."""
    return stages.alert_stage(spark, args.lake_dir)


def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the small files left in the curated layer by incremental runs."""
    return CURATED_LAYER.compact(spark, args.lake_dir, args.target_bytes)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the per-rule report for the production alerts."""
    if not files.exists(spark, table_path(args.lake_dir, ALERTS_TABLE)):
        raise FileNotFoundError(f"{args.lake_dir} holds no alerts table.")
    return AlertTables(spark, args.lake_dir).report()


def _job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run any job by name and show the first rows of its result."""
    result_df = JOBS[args.name](spark, args.data_dir, **_build_job_options(args))
    return (
        overwrite_table(result_df, args.result_dir, args.name)
        if args.result_dir
        else result_df
    )


def _follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a streaming job from its checkpoint, on a trigger interval or once."""
    job = STREAMS[args.name](spark, args.source_dir, args.output_dir, args.lookup_dir)
    if args.once:
        job.run_once()
    else:
        job.start(args.every).awaitTermination()
    return job.result()


def _import_model(spark: SparkSession, args: Namespace) -> MetricRows:
    """Import an XGBoost JSON model into a model directory, naming it after the file."""
    model = from_xgboost(
        json.loads(args.file.read_text(encoding="utf-8")), args.file.stem
    )
    add_model(spark, args.model_dir, model)
    return [{"model_name": model.name, "trees": len(model.trees)}]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="claimsift", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=describe_job(action), description=describe_job(action)
        )
        subparser.set_defaults(action=action)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}-dir", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return subparser

    run = _add_database_args(_add_limit_args(add_command("run", _run, "data", "lake")))
    run.add_argument(
        "--run-id",
        help="the run to start or resume (default: an unfinished one, or today's date)",
    )
    run.add_argument(
        "--first-wait",
        type=float,
        default=FIRST_WAIT_SECONDS,
        help="seconds until the first retry",
    )
    add_command("curate", _curate, "data", "lake")
    _add_limit_args(add_command("flag", _flag, "lake"))
    score = add_command("score", _score, "model", "lake")
    score.add_argument(
        "--model-name", help="the model to use (default: the least name)"
    )
    _add_database_args(add_command("load", _load, "lake"))
    add_command("alert", _alert, "lake")
    add_command("report", _report, "lake")
    add_command("compact", _compact, "lake").add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size of a merged file",
    )

    job = _add_database_args(add_command("job", _job, "data"))
    job.add_argument("name", choices=JOBS, metavar="name", help="see the list command")
    job.add_argument("--output-dir", help="where a job that keeps tables keeps them")
    job.add_argument(
        "--result-dir", help="store the whole result here, as <name>.parquet"
    )
    job.add_argument(
        "--earlier-run",
        type=_parse_timestamp,
        help="ISO time of the run to compare with",
    )
    job.add_argument(
        "--options",
        type=json.loads,
        default={},
        help="the job's other parameters, as JSON",
    )

    follow = add_command("follow", _follow, "source", "output")
    follow.add_argument(
        "name", choices=STREAMS, metavar="name", help="see the list command"
    )
    follow.add_argument(
        "--lookup-dir", help="the tables that are read whole (default: the source)"
    )
    follow.add_argument(
        "--every", default="10 minutes", help="the interval (default: %(default)s)"
    )
    follow.add_argument(
        "--once", action="store_true", help="work off the new files and stop"
    )

    add_command("import-model", _import_model, "model").add_argument("file", type=Path)
    subparsers.add_parser("list", help="List the jobs and the streaming jobs.")
    return parser


def _add_limit_args(parser: ArgumentParser) -> ArgumentParser:
    group = parser.add_argument_group("rule limits", describe_job(RuleThresholds))
    for field in fields(RuleThresholds):
        option = "--" + field.name.replace("_", "-")
        kwargs = (
            {"action": "store_true"} if field.type is bool else {"type": field.type}
        )
        help_text = f"{_LIMIT_ARG_HELP[field.name]} (default: %(default)s)"
        group.add_argument(option, default=field.default, help=help_text, **kwargs)
    return parser


def _add_database_args(parser: ArgumentParser) -> ArgumentParser:
    # Read the config from a file to keep passwords out of the process list and shell history.
    def load_database_config(path: str) -> Database:
        return Database(**json.loads(Path(path).read_text(encoding="utf-8")))

    parser.add_argument(
        "--database", type=load_database_config, help="a JSON file of JDBC settings"
    )
    return parser


def _limits_from_args(args: Namespace) -> RuleThresholds:
    return RuleThresholds(
        **{field.name: getattr(args, field.name) for field in fields(RuleThresholds)}
    )


def _build_job_options(args: Namespace) -> dict:
    overrides = {
        name: getattr(args, name) for name in ("output_dir", "earlier_run", "database")
    }
    return args.options | {
        name: value for name, value in overrides.items() if value is not None
    }


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _print_result(result: DataFrame | MetricRows) -> None:
    if isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=40)
    else:
        print(json.dumps(result, default=str))
