"""Tests for raw table ingestion, curation and data quality gates."""

from datetime import date
from pathlib import Path

import pytest

from claimsift.functions.literals import create_literal_df
from claimsift.operators.curation import curate
from claimsift.plans import data_quality
from claimsift.schemas import AMOUNT, RAW_LABELS, RAW_OUTPATIENT
from claimsift.sources.tables import (
    SchemaMismatchError,
    conform_to_schema,
    read_table,
    normalize_column_names,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.made_up import claim, day, make_label, make_timestamp, patient, make_stay


def test_normalization_trims_lowercases_and_maps_legacy_column_names():
    names = normalize_column_names(
        [" BeneID ", "ClmFromDt", "InsuranceClaimAmtReimbursed"]
    )
    assert names == ["beneid", "claimstartdt", AMOUNT]


@pytest.mark.parametrize(
    "names", [["BeneID", " beneid"], ["clmfromdt", "ClaimStartDt"]]
)
def test_rejects_column_name_collisions(names):
    with pytest.raises(SchemaMismatchError, match="Several columns"):
        normalize_column_names(names)


def test_schema_error_reports_missing_column(spark):
    with pytest.raises(SchemaMismatchError, match="potentialfraud"):
        conform_to_schema(
            create_literal_df(spark, [("P",)], "provider string"), RAW_LABELS
        )


def test_reads_raw_table_from_csv(spark, tmp_path):
    (tmp_path / "raw_outpatient.csv").write_text(
        "ClaimID, BeneID ,Provider,ClmFromDt,ClmThruDt,InscClaimAmtReimbursed,DeductibleAmtPaid,"
        "AttendingPhysician,OperatingPhysician,Remark\n"
        'C1,B1,"P ""one"", east",2024-01-01,NA,-0.5,NA,D1,,ignored\n'
    )
    visits_df = read_table(spark, str(tmp_path), "raw_outpatient")
    assert visits_df.schema == RAW_OUTPATIENT
    assert collect_rows(
        visits_df, "provider", "claimstartdt", AMOUNT, "deductibleamtpaid"
    ) == [('P "one", east', "2024-01-01", -0.5, None)]


def test_reads_raw_table_from_catalog(spark):
    spark.sql("CREATE DATABASE landing")
    labels_df = create_literal_df(
        spark, [("Yes", "P")], "PotentialFraud string, Provider string"
    )
    labels_df.write.saveAsTable("landing.raw_labels")
    assert collect_rows(read_table(spark, "catalog:landing", "raw_labels")) == [
        ("P", "Yes")
    ]


def test_parses_only_valid_dates_in_strict_iso_format(tables):
    # Synthetic dates that are deliberately invalid.
    invalid_dates = [
        None,
        "",
        "NA",
        "2023-02-29",
        "03/15/2024",
        "20240315",
        "2024-3-15",
        "2024-03",
    ]
    invalid_dates += [
        "2024-03-15 00:00:00",
        " 2024-03-15",
        "2024-03-15\n",
        "٢٠٢٤-03-15",
        "0000-01-01",
    ]
    expected = dict.fromkeys(invalid_dates) | {
        text: date.fromisoformat(text)
        for text in ("2024-02-29", "1969-12-31", "0001-01-01")
    }
    tables.add(
        raw_outpatient=[claim(claimid=text, claimstartdt=text) for text in expected]
    )
    assert (
        dict(collect_rows(tables.inputs.claims, "claimid", "claimstartdt")) == expected
    )


def test_features_preserve_negative_and_null_values(tables):
    tables.add(
        raw_inpatient=[
            make_stay(0, 4, claimid="stay", beneid="old", claimenddt=str(day(5))),
            make_stay(
                0, 4, claimid="open", beneid="unborn", dischargedt="NA", amount=None
            ),
        ],
        raw_outpatient=[
            claim(claimid="visit", beneid="unknown", claimenddt=str(day(-2)))
        ],
        raw_beneficiary=[
            patient("old", 3, dob="1944-01-19", dod="2024-05-01", chroniccond_11=None),
            patient("unborn", dob=str(day(1))),
        ],
    )
    features = (
        AMOUNT,
        "claim_duration_days",
        "los_days",
        "patient_age",
        "chronic_condition_count",
    )
    assert_same_rows(
        collect_rows(tables.inputs.curated, "claimid", *features, "is_deceased"),
        [
            ("stay", 100.0, 5, 4, 79, 3, True),
            ("open", 0.0, 0, None, -1, 0, False),
            ("visit", 100.0, -2, 0, None, None, None),
        ],
    )


def test_labels_map_to_one_zero_or_null(tables):
    is_fraud_by_label = {
        "Yes": 1,
        " yes ": 1,
        "YES": 1,
        "\tYes": 0,
        "Y": 0,
        "No": 0,
        "": 0,
        None: 0,
    }
    tables.add(
        raw_labels=[make_label(repr(label), label) for label in is_fraud_by_label]
        + [make_label(None)],
        raw_outpatient=[
            claim(provider=provider)
            for provider in [*map(repr, is_fraud_by_label), "unlisted", None]
        ],
    )
    expected = {repr(label): is_fraud for label, is_fraud in is_fraud_by_label.items()}
    actual = dict(collect_rows(tables.inputs.curated, "provider", "is_fraud"))
    assert actual == expected | {"unlisted": None, None: None}


def test_audits_report_fan_out_from_duplicate_join_keys(spark, tables):
    tables.add(
        raw_outpatient=[
            claim(claimid=None, beneid="B", provider="P"),
            claim(beneid=None),
        ],
        raw_beneficiary=[patient("B")] * 3 + [patient(None)] * 2,
        raw_labels=[make_label("P", "Yes"), make_label("P", "No")],
    )
    assert tables.inputs.curated.count() == 7
    checks_df = data_quality.claim_quality_gate(spark, tables.dir)
    assert ("null_claim_id_pct", 6, 7) in collect_rows(
        checks_df, "check_name", "bad_rows", "total_rows"
    )
    problems_df = data_quality.audit_join_keys(spark, tables.dir).filter(
        "lookup_rows > 0"
    )
    assert_same_rows(
        collect_rows(problems_df, "key_value", "problem", "extra_rows"),
        [("B", "REPEATED", 2), ("P", "CONFLICTING", 1)],
    )


def test_suggests_id_repair_only_for_unambiguous_match(spark, tables):
    tables.add(
        raw_beneficiary=map(patient, ["B1", "B1", "B2", "b2", None]),
        raw_outpatient=[
            claim(beneid=beneid)
            for beneid in ("B1", "\tb1 ", "\tb1 ", " B2", "B3", None)
        ],
    )
    repairs_df = data_quality.suggest_id_repairs(spark, tables.dir)
    assert collect_rows(repairs_df) == [("raw_beneficiary", "\tb1 ", "B1", 2)]


def test_small_batch_filters_patients_with_broadcast_semi_join(spark, tables):
    inputs = tables.add(
        raw_outpatient=[claim(beneid="7"), claim(beneid="7"), claim()]
    ).inputs
    patients_df = spark.range(1_000_000).selectExpr(
        "string(id) AS beneid",
        "'2000-01-01' AS dob",
        "'NA' AS dod",
        "now() AS received_at",
    )
    curated_df = curate(inputs.claims, patients_df, inputs.labels)
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(curated_df)
    assert_same_rows(collect_rows(curated_df, "patient_age"), [(24,), (24,), (None,)])


def test_quarantines_entire_failed_day_and_publishes_other_days(
    spark, tables, output_dir
):
    end_of_day = make_timestamp(1, microseconds=-1)
    tables.add(
        raw_outpatient=[
            claim(claimid="good day", received_at=end_of_day),
            claim(claimid="innocent", received_at=make_timestamp(1)),
            claim(-1.0, claimid="guilty", provider=None, received_at=make_timestamp(1)),
        ]
    )
    deliveries_df = data_quality.gate_daily_deliveries(spark, tables.dir, output_dir)
    assert dict(collect_rows(deliveries_df, "delivery_date", "passed")) == {
        day(0): True,
        day(1): False,
    }

    def read_failed_checks(outcome):
        df = spark.read.parquet(f"{output_dir}/gated_claims/outcome={outcome}")
        return dict(collect_rows(df, "claimid", "failed_checks"))

    failed_checks = ["null_provider_pct", "negative_amount_pct"]
    assert read_failed_checks("accepted") == {"good day": []}
    assert read_failed_checks("quarantined") == {
        "innocent": failed_checks,
        "guilty": failed_checks,
    }


def test_profiles_every_column_of_empty_tables(spark, tables):
    profile_df = data_quality.profile_raw_tables(spark, tables.dir)
    metrics = collect_rows(profile_df, "row_count", "null_count", "distinct_count")
    assert metrics == [(0, 0, 0)] * (13 + 11 + 16 + 2)
