"""Tests for incrementally maintained tables."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimsift.functions.literals import create_literal_df
from claimsift.plans import upkeep
from claimsift.plans.curated_layer import read_curated_quarter
from claimsift.session import default_settings
from claimsift.sources.batch_tables import (
    AppendTable,
    BatchHistory,
    KeyedTable,
    get_compacted_batch_ids,
)
from claimsift.sources.deliveries import split_by_arrival
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    get_physical_plan,
    collect_rows,
)
from tests.made_up import (
    add_edge_case_rows,
    claim,
    make_timestamp,
    patient,
    make_stage_row,
    make_stay,
)


def test_uncommitted_batch_is_ignored_on_read_and_rewritten_on_retry(spark, output_dir):
    table = AppendTable(spark, output_dir, "id long")
    assert table.append(0, spark.range(2)) and not table.append(0, spark.range(9))
    table.append(1, spark.range(2, 3))
    Path(output_dir, "batch=1/_SUCCESS").unlink()
    assert table.read().count() == 2
    table.append(1, spark.range(2, 4))
    assert_same_rows(collect_rows(table.read()), [(0,), (1,), (2,), (3,)])


def test_append_commits_with_dynamic_partition_overwrite_enabled(spark, output_dir):
    table = AppendTable(spark, output_dir, "id long, kind long", folders=["kind"])
    with default_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.append(0, spark.range(2).selectExpr("id", "id AS kind"))
    assert table.read().count() == 2


@pytest.mark.parametrize(
    ("times", "sizes"),
    [
        ([], [0]),
        ([make_timestamp(0), make_timestamp(0.9)], [2]),
        (
            [
                make_timestamp(1, microseconds=-1),
                make_timestamp(1),
                make_timestamp(1.5),
            ],
            [1, 2],
        ),
        ([datetime.min, datetime.max], [1, 0, 1]),
    ],
)
def test_split_by_arrival_aligns_batches_to_day_boundaries(tables, times, sizes):
    stage_df = tables.add(
        fraud_alerts_stage=[make_stage_row(loaded_at=ts) for ts in times]
    ).inputs.stage
    assert [
        batch_df.count()
        for batch_df in split_by_arrival(stage_df, "loaded_at", steps=3)
    ] == sizes


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, output_dir):
    schema = "key string, value int"
    table = KeyedTable(spark, output_dir, schema, ["key"], merge_every=2)
    for batch_id, key in [(0, "a"), (1, None), (2, "b"), (4, None), (5, "b")]:
        table.upsert(batch_id, create_literal_df(spark, [(key, batch_id)], schema))
    assert dict(collect_rows(table.read())) == {"a": 0, None: 4, "b": 5}
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        "batch=4",
        "batch=5",
    }
    with pytest.raises(ValueError, match="must rise"):
        table.upsert(3, table.read())


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    ("wanted", "pushed"), [(50, "In(key"), (20_000, "LessThanOrEqual(key")]
)
def test_key_lookup_pushes_down_filter_to_scan(spark, output_dir, wanted, pushed):
    table = KeyedTable(spark, output_dir, "key string, id long", ["key"])
    source_df = spark.range(100_000).withColumn("key", F.format_string("K%06d", "id"))
    table.upsert(0, source_df)
    matched_df = table.rows_for(source_df.filter(F.col("id") < wanted).select("key"))
    assert (
        pushed in get_physical_plan(matched_df).partition("PushedFilters")[2]
        and matched_df.count() == wanted
    )


def test_batch_history_compacts_directories_without_losing_rows(spark, output_dir):
    history = BatchHistory(spark, output_dir, "id long", merge_every=2)
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6):
        assert collect_rows(history.add(batch_id, spark.range(1))) == [(0, batch_id)]
    assert sorted(collect_rows(history.through(6))) == [
        (0, batch_id) for batch_id in range(7)
    ]
    assert len({Path(path).parent for path in history.through(6).inputFiles()}) == 3
    assert len(get_compacted_batch_ids(range(52_560), 16)) == 30


def test_current_alerts_upsert_is_idempotent_and_order_independent(
    spark, tables, output_dir
):
    first_df, last_df = split_by_arrival(
        add_edge_case_rows(tables).inputs.stage, "loaded_at", steps=2
    )
    current_alerts = upkeep.CurrentAlerts(spark, output_dir)
    for batch_id, batch_df in enumerate([last_df, first_df, last_df]):
        current_alerts.apply(batch_id, batch_df)
    assert_matches_sql(current_alerts.table.read(), tables.dir, "upsert_current_alerts")


def test_current_claims_upsert_is_idempotent_and_order_independent(
    spark, tables, output_dir
):
    tables.add(
        raw_outpatient=[claim(claimid=None, received_at=make_timestamp(500))] * 2
    )
    claims_df = add_edge_case_rows(tables).inputs.claims
    first_df, last_df = split_by_arrival(claims_df, "received_at", steps=2)
    current_claims = upkeep.CurrentClaims(spark, output_dir)
    for batch_id, delivery in enumerate(
        [(last_df, "last"), (first_df, "first"), (last_df, "last")]
    ):
        current_claims.apply(batch_id, *delivery)
    assert_matches_sql(
        current_claims.table.read(), tables.dir, "merge_claim_corrections"
    )
    assert (
        current_claims.without_id.read().count()
        == claims_df.filter("claimid IS NULL").count()
        > 0
    )


def test_identical_rows_with_null_id_are_quarantined_once_per_delivery(
    spark, tables, output_dir
):
    claims_df = tables.add(raw_outpatient=[claim(claimid=None)]).inputs.claims
    current_claims = upkeep.CurrentClaims(spark, output_dir)
    for batch_id in (0, 1, 1):
        current_claims.apply(batch_id, claims_df)
    assert current_claims.without_id.read().count() == 2


def test_patient_history_has_one_scd2_version_per_change(spark, tables, output_dir):
    updates = [(0, 1), (1, 1), (2, 0), (2, 2), (10, 2), (11, 1)]
    tables.add(
        raw_beneficiary=[
            patient("B", n, received_at=make_timestamp(arrival_day))
            for arrival_day, n in updates
        ]
    )
    first_df, last_df = split_by_arrival(
        tables.inputs.beneficiaries, "received_at", steps=2
    )
    history = upkeep.PatientHistory(spark, output_dir)
    for batch_id, batch_df in enumerate([first_df, last_df, first_df]):
        history.apply(batch_id, batch_df)
    assert_same_rows(
        collect_rows(
            history.table.read(), "valid_from", "valid_to", "chronic_condition_count"
        ),
        [
            (make_timestamp(0), make_timestamp(2), 1),
            (make_timestamp(2), make_timestamp(11), 2),
            (make_timestamp(11), None, 1),
        ],
    )


def test_claims_join_patient_record_as_of_arrival(spark, tables):
    updates = [(1, 1), (3, 2), (3, 3), (5, 4)]
    tables.add(
        raw_beneficiary=[
            patient("B", n, received_at=make_timestamp(arrival_day))
            for arrival_day, n in updates
        ],
        raw_outpatient=[
            claim(beneid="B", received_at=make_timestamp(arrival_day))
            for arrival_day in range(7)
        ],
    )
    enriched_df = upkeep.enrich_claims_as_of_arrival(spark, tables.dir).orderBy(
        "received_at"
    )
    condition_counts = [
        count for (count,) in collect_rows(enriched_df, "chronic_condition_count")
    ]
    assert condition_counts == [None, 1, 1, 3, 3, 4, 4]


def test_baseline_updates_are_numerically_stable_and_idempotent(
    spark, tables, output_dir
):
    tables.add(raw_outpatient=[claim(1e9 + n, start=n) for n in range(3)])
    for _ in range(2):
        baselines_df = upkeep.update_amount_baselines(spark, tables.dir, output_dir)
    assert_same_rows(
        collect_rows(baselines_df, "total_claims", "mean_amt", "std_amt"),
        [(1, 1e9, None), (2, 1e9 + 0.5, 0.5**0.5), (3, 1e9 + 1, 1.0)],
    )


def test_stage_deduplicates_by_claim_and_rule_keeping_first_eligible_load(
    spark, tables, output_dir
):
    def run_load(load_no):
        [metrics] = stage.apply(load_no, tables.inputs.stage)
        return metrics["appended"], metrics["skipped"]

    stage = upkeep.DeduplicatedStage(spark, output_dir)
    tables.add(
        fraud_alerts_stage=[
            make_stage_row(0.6, claimid="A"),
            make_stage_row(0.5, claimid="B"),
        ]
    )
    assert run_load(1) == (1, 0)
    tables.add(fraud_alerts_stage=[make_stage_row(0.7, claimid="B")])
    assert [run_load(2), run_load(2), run_load(3)] == [(1, 1), (0, 2), (0, 2)]
    assert dict(collect_rows(stage.table.read(), "claimid", "load_no")) == {
        "A": 1,
        "B": 2,
    }


def test_read_curated_quarter_prunes_partitions(spark, tables, output_dir):
    tables.add(
        raw_inpatient=[make_stay(0, 1), make_stay(100, 103)],
        raw_outpatient=[claim(start=100)],
    )
    quarter_df = read_curated_quarter(spark, tables.dir, output_dir)
    for path in get_file_mtimes(output_dir):
        if "claim_month=4/claim_type=INPATIENT" not in path:
            Path(path).write_text("corrupted on purpose, so that reading it would fail")
    assert collect_rows(quarter_df, "claim_month", "claim_rows", "avg_los_days") == [
        (4, 1, 3.0)
    ]
