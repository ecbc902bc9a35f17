"""Tests for alert reports and audit sampling."""

import random

import pytest

from claimsift.operators.alerts import build_production_alerts
from claimsift.operators.investigation import draw_stratified_sample
from claimsift.plans import reports
from claimsift.sources.alert_tables import REPORT_VIEW, AlertTables
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import day, make_stage_row


def test_report_view_reflects_appends_and_sorts_by_count_descending(
    spark, tables, output_dir
):
    flag_types = ["rare", "tied", "tied", None, None]
    tables.add(
        fraud_alerts_stage=[
            *(make_stage_row(flag_type=flag_type) for flag_type in flag_types),
            make_stage_row(0.5),
        ]
    )
    report_df = reports.fraud_summary_report(spark, tables.dir, output_dir)
    report_rows = collect_rows(
        report_df, "flag_type", "flagged_count", "confirmed_fraud_count", "report_rank"
    )
    assert report_rows == [(None, 2, 0, 1), ("tied", 2, 0, 1), ("rare", 1, 0, 3)]

    alert_tables = AlertTables(spark, output_dir)
    alert_tables.append_to_alerts(build_production_alerts(tables.inputs.stage))
    view_df = spark.table(f"{alert_tables.database}.{REPORT_VIEW}")
    assert collect_rows(view_df, "flagged_count") == [(4,), (4,), (2,)]
    with pytest.raises(RuntimeError, match="never by both"):
        alert_tables.alerts_sink()


def test_worklist_aggregates_alerts_per_claim_and_breaks_ties(spark, tables):
    tables.add(
        fraud_alerts_stage=[
            make_stage_row(0.6, claimid="top", flag_type="b"),
            make_stage_row(0.99, claimid="top", flag_type="B"),
            *[make_stage_row(claimid=claimid, flag_type=None) for claimid in "edcba"],
            make_stage_row(claimid=None),
        ]
    )
    worklist_df = reports.investigator_worklist(spark, tables.dir)
    assert_same_rows(
        collect_rows(worklist_df, "case_rank", "claimid", "flag_types"),
        [
            (1, "top", ["B", "b"]),
            (2, "a", []),
            (3, "b", []),
            (4, "c", []),
            (5, "d", []),
        ],
    )


def test_previous_rank_includes_ranks_outside_top_ten_for_prior_month_only(
    spark, tables
):
    january_rows = [make_stage_row(provider=f"P{n:02}") for n in range(1, 13)]
    later_rows = [
        make_stage_row(provider="P12", claimstartdt=day(offset)) for offset in (30, 90)
    ]
    top_providers_df = reports.top_providers_by_month(
        spark, tables.add(fraud_alerts_stage=january_rows + later_rows).dir
    ).filter("provider = 'P12'")
    ranks = collect_rows(top_providers_df, "service_month", "previous_rank")
    assert {month.month: rank for month, rank in ranks} == {2: 12, 4: None}


def test_audit_sample_is_unbiased_and_ignores_row_order_and_duplicates(tables):
    claimids = [f"C{n:03}" for n in range(400)]
    rows = [make_stage_row(claimid=claimid, flag_type="large") for claimid in claimids]
    rows += [
        make_stage_row(claimid=claimid, flag_type="small")
        for claimid in ("C1", "C2", None)
    ]
    tables.add(
        fraud_alerts_stage=[
            *rows,
            make_stage_row(flag_type=None),
            make_stage_row(0.5, flag_type="small"),
        ]
    )
    sample = collect_rows(draw_stratified_sample(tables.inputs.alerts))
    assert_same_rows(
        [
            (flag_type, draw_no, *stratum_stats)
            for flag_type, draw_no, _, *stratum_stats in sample
        ],
        [("large", n, 400, 100, 4.0) for n in range(1, 101)]
        + [("small", n, 2, 2, 1.0) for n in (1, 2)],
    )
    sampled_ids = {
        claimid for flag_type, _, claimid, *_ in sample if flag_type == "large"
    }
    assert (
        len(sampled_ids) == 100
        and 30 <= len(sampled_ids.intersection(claimids[:200])) <= 70
    )

    tables.add(fraud_alerts_stage=random.Random(0).choices(rows[:50], k=500))
    assert_same_rows(
        collect_rows(draw_stratified_sample(tables.inputs.alerts.repartition(3))),
        sample,
    )
    assert set(
        collect_rows(draw_stratified_sample(tables.inputs.alerts, seed=1))
    ) != set(sample)
