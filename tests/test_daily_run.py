"""End-to-end pipeline tests: quality gates, retries, restarts and the CLI."""

import json
from pathlib import Path

import pytest

from claimsift.cli import main
from claimsift.jobs import JOBS, STREAMS, describe_job
from claimsift.schemas import STAGE
from claimsift.sources.alert_tables import AlertTables
from tests.comparing import collect_rows
from tests.made_up import claim, make_label, make_stage_row, make_stump

EXPECTED_REPORT = [("DUPLICATE_CLAIM", 2, 0.881, 500.0, 1, 2, 1)]


@pytest.fixture
def data_dir(tables):
    """Write two double-billed services; the model flags only the more expensive one."""
    claims = [
        claim(amount, provider="P", beneid="B") for amount in (500.0, 500.0, 50.0, 50.0)
    ]
    tables.add(
        raw_outpatient=claims,
        raw_labels=[make_label("P")],
        model_trees=[make_stump(0, 100, 0, 2)],
    )
    return tables.dir


def inject_failure_after(step):
    def run_then_fail(*args):
        step(*args)
        raise OSError("lost the connection")

    return run_then_fail


def test_cli_runs_jobs_and_streams_by_name(spark, tables, output_dir):
    tables.add(fraud_alerts_stage=[make_stage_row(0.75)])
    assert (
        main(
            [
                "job",
                "stage_summary",
                "--data-dir",
                tables.dir,
                "--result-dir",
                output_dir,
            ]
        )
        == 0
    )
    summary_df = spark.read.parquet(f"{output_dir}/stage_summary.parquet")
    assert collect_rows(summary_df) == [("DUPLICATE_CLAIM", 1, 0.75, 1)]

    dir_args = ["--source-dir", tables.dir, "--output-dir", output_dir]
    assert main(["follow", "stage_to_alerts", "--once", *dir_args]) == 0
    assert AlertTables(spark, output_dir).alerts().count() == 1


def test_cli_report_fails_for_missing_lake_dir(spark, output_dir):
    assert main(["report", "--lake-dir", output_dir]) == 1
    assert not Path(output_dir).exists()


def test_cli_rejects_unsupported_job_option(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "job",
                "stage_summary",
                "--data-dir",
                "unused",
                "--options",
                '{"year": 2024}',
            ]
        )
    assert "takes no options" in capsys.readouterr().err


def test_cli_lists_all_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(JOBS) + len(STREAMS)
    assert all(line.endswith(".") for line in lines)


def test_job_guide_lists_all_jobs_with_descriptions():
    guide = (
        Path(__file__).parents[1].joinpath("docs/jobs.md").read_text(encoding="utf-8")
    )
    rows = [
        line.strip("| ").split(" | ")
        for line in guide.splitlines()
        if line.startswith("| `")
    ]
    documented_jobs = {row[0].strip("`"): row[-1] for row in rows}
    assert documented_jobs == {name: describe_job(job) for name, job in JOBS.items()}
