"""Tests for streaming jobs: restarts, idle runs and time boundary conditions."""

import os
import time
from pathlib import Path

import pytest
from claimsift.sources.tables import table_path
from claimsift.streaming import alerts, rules
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import (
    Tables,
    add_edge_case_rows,
    claim,
    day,
    make_claim_file,
    make_timestamp,
    make_stage_row,
    make_stay,
)


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    tables = add_edge_case_rows(
        Tables(spark, tmp_path_factory.mktemp("history")), files=3, seed=1
    )
    csv_text = "claimid,beneid\nC,B\nshort\n"
    return tables.add(
        claim_files=[
            make_claim_file(n, csv_text, received_at=make_timestamp(n))
            for n in range(4)
        ]
    )


def test_running_job_processes_new_rows_on_each_trigger(spark, tables, output_dir):
    job = alerts.StageToAlerts(spark, tables.dir, output_dir)
    query = job.start(every="1 second")
    try:
        for expected_count in (1, 2):
            tables.add(
                fraud_alerts_stage=[
                    make_stage_row(0.51),
                    make_stage_row(0.5),
                    make_stage_row(None),
                ]
            )
            deadline = time.monotonic() + 60
            while job.result().count() < expected_count and time.monotonic() < deadline:
                query.processAllAvailable()
            assert (
                job.result().filter("processed_at IS NOT NULL").count()
                == expected_count
            )
    finally:
        query.stop()


def test_alerts_exclude_files_from_uncommitted_batch(spark, tables, output_dir):
    job = alerts.StageToAlerts(
        spark, tables.add(fraud_alerts_stage=[make_stage_row()]).dir, output_dir
    )
    job.run_once()
    for part_file in list(Path(output_dir, "fraud_alerts.parquet").glob("part-*")):
        part_file.with_name(f"lost-{part_file.name}").write_bytes(
            part_file.read_bytes()
        )
    assert job.result().count() == 1


def test_new_file_with_old_mtime_is_not_skipped(spark, tables, output_dir):
    job = alerts.StageToAlerts(
        spark, tables.add(fraud_alerts_stage=[make_stage_row()]).dir, output_dir
    )
    job.run_once()
    tables.add(fraud_alerts_stage=[make_stage_row()])
    one_year_ago = time.time() - 365 * 86_400
    for file in Path(table_path(tables.dir, "fraud_alerts_stage")).iterdir():
        os.utime(file, (one_year_ago, one_year_ago))
    job.run_once()
    assert job.result().count() == 2


def test_repeated_backfill_is_rejected(spark, tables, output_dir):
    assert alerts.StageToAlerts.backfill(spark, tables.dir, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        alerts.StageToAlerts.backfill(spark, tables.dir, output_dir)


def test_late_duplicate_is_reported_once_and_redeliveries_are_ignored(
    spark, tables, output_dir
):
    def process_batch(arrival_day, *claimids):
        common_fields = {
            "provider": "P",
            "beneid": "B",
            "received_at": make_timestamp(arrival_day),
        }
        tables.add(
            raw_outpatient=[
                claim(claimid=claimid, **common_fields) for claimid in claimids
            ]
        )
        job.run_once()
        return collect_rows(job.result(), "claimid", "received_at", "original_claimid")

    job = rules.DuplicateClaims(spark, tables.dir, output_dir)
    assert process_batch(1, "Z", "Z") == []
    assert process_batch(3000, "A", "Z") == [("A", make_timestamp(3000), "Z")]
    assert process_batch(3001, "A") == [("A", make_timestamp(3000), "Z")]


def test_window_exceeds_threshold_at_51st_claim_and_closes_after_120_days(
    spark, tables, output_dir
):
    def process_batch(*timestamps):
        tables.add(
            raw_outpatient=[claim(provider="P", received_at=ts) for ts in timestamps]
        )
        job.run_once()
        return collect_rows(job.result())

    job = rules.ProviderWindows(spark, tables.dir, output_dir)
    assert process_batch(*[make_timestamp(1)] * 49) == []
    flagged_windows = process_batch(
        make_timestamp(120),
        make_timestamp(120, seconds=-1),
        make_timestamp(3),
        make_timestamp(2),
    )
    assert flagged_windows == [("P", day(0), 52, make_timestamp(3))]
    assert collect_rows(job.too_late.read(), "received_at") == [(make_timestamp(120),)]


def test_visits_and_stays_join_within_90_days_in_either_arrival_order(
    spark, tables, output_dir
):
    def make_visit(claimid, received_at):
        return claim(claimid=claimid, start=2, beneid="B", received_at=received_at)

    job = rules.VisitsDuringStays(spark, tables.dir, output_dir)
    batches = [
        (
            [
                make_visit("too early", make_timestamp(10, seconds=-1)),
                make_visit("early", make_timestamp(10)),
            ],
            [],
        ),
        (
            [claim(received_at=make_timestamp(99))],
            [make_stay(0, 5, received_at=make_timestamp(99))],
        ),
        ([], [make_stay(0, 5, beneid="B", received_at=make_timestamp(100))]),
        (
            [
                make_visit("late", make_timestamp(190)),
                make_visit("too late", make_timestamp(190, seconds=1)),
            ],
            [],
        ),
    ]
    for visits, stays in batches:
        tables.add(raw_outpatient=visits, raw_inpatient=stays)
        job.run_once()
    assert_same_rows(
        collect_rows(job.result(), "visit_claimid", "matched_at"),
        [("early", make_timestamp(100)), ("late", make_timestamp(190))],
    )


def test_join_matches_rows_arriving_far_out_of_order(spark, tables, output_dir):
    def make_visit(claimid, arrival_day):
        return claim(
            claimid=claimid,
            start=2,
            beneid="B",
            received_at=make_timestamp(arrival_day),
        )

    job = rules.VisitsDuringStays(spark, tables.dir, output_dir)
    common_fields = {"received_at": make_timestamp(100)}
    tables.add(
        raw_outpatient=[claim(**common_fields)],
        raw_inpatient=[make_stay(0, 5, beneid="B", **common_fields)],
    )
    query = job.start(every="0 seconds")
    try:
        for visits in (
            [make_visit("three days behind", 97), make_visit("a year on", 500)],
            [make_visit("old", 11)],
            [],
        ):
            query.processAllAvailable()
            tables.add(raw_outpatient=visits)
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_rows(job.result(), "visit_claimid")) == [
        ("old",),
        ("three days behind",),
    ]


def test_case_stays_open_across_runs_until_seven_day_inactivity_gap(
    spark, tables, output_dir
):
    job = alerts.ProviderCases(spark, tables.dir, output_dir)
    timestamps = [
        make_timestamp(0),
        make_timestamp(7, microseconds=-1),
        make_timestamp(14, microseconds=-1),
    ]
    for loaded_at in timestamps:
        tables.add(fraud_alerts_stage=[make_stage_row(loaded_at=loaded_at)])
        job.run_once()
    assert_same_rows(
        collect_rows(job.result(), "opened_at", "last_alert_at", "alert_rows"),
        [(timestamps[0], timestamps[1], 2), (timestamps[2], timestamps[2], 1)],
    )
