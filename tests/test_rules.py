"""Boundary tests for the three fraud rules and the flags they produce."""

import statistics
from pathlib import Path

import pytest

from claimsift.functions.literals import create_literal_df
from claimsift.operators import rules
from claimsift.operators.flagging import BILLING_COLUMNS, build_flags
from claimsift.operators.rules import RuleThresholds
from claimsift.schemas import FLAGGED
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import add_edge_case_rows, claim, day


def make_provider_claims(provider, start_days):
    return [claim(start=start, provider=provider) for start in start_days]


def test_duplicates_require_non_null_service_key_and_two_claim_ids(tables):
    def make_claim_pair(**overrides):
        return [claim(**{"provider": "P", "beneid": "B"} | overrides) for _ in range(2)]

    service_key = {"provider": "P", "beneid": "billed thrice"}
    tables.add(
        raw_inpatient=[claim(None, claimid="first", **service_key)],
        raw_outpatient=[
            claim(0.0, claimid="second", **service_key),
            claim(-0.0, claimid=None, **service_key),
            claim(0.01, **service_key),
            *make_claim_pair(provider=None),
            *make_claim_pair(beneid=None),
            *make_claim_pair(claimstartdt="NA"),
            *make_claim_pair(claimid=None),
            claim(provider="P", beneid="B"),
        ],
    )
    duplicates_df = rules.find_duplicate_claims(tables.inputs.claims)
    assert_same_rows(
        collect_rows(duplicates_df, "claimid", "occurrence_count", "risk_score"),
        [("first", 2, 0.7), ("second", 2, 0.7), (None, 2, 0.7)],
    )


def test_z_score_of_exactly_three_is_not_abnormal(tables):
    # The mean is 0 and the sample standard deviation is 1.
    tables.add(raw_outpatient=[claim(amount) for amount in [3.0, -3.0] + [0.0] * 17])
    claims_df = tables.inputs.claims
    assert rules.find_abnormal_amounts(claims_df).isEmpty()
    assert (
        rules.find_abnormal_amounts(claims_df, RuleThresholds(z_score=2.999)).count()
        == 2
    )


def test_single_claim_and_constant_amounts_are_not_abnormal(tables):
    tables.add(raw_inpatient=[claim(1e9)])
    for _ in range(3):
        tables.add(raw_outpatient=[claim(0.1) for _ in range(7)])
    assert rules.find_abnormal_amounts(
        tables.inputs.claims, RuleThresholds(z_score=0)
    ).isEmpty()


def test_abnormal_amount_risk_score_is_not_capped(tables):
    amounts = [10.0] * 200 + [1e6]
    tables.add(
        raw_outpatient=map(claim, amounts), raw_inpatient=[claim(1e6), claim(2e6)]
    )
    z_score = (1e6 - statistics.mean(amounts)) / statistics.stdev(amounts)
    abnormal_df = rules.find_abnormal_amounts(tables.inputs.claims)
    assert_same_rows(
        collect_rows(abnormal_df, "z_score", "risk_score"), [(z_score, 1.41)]
    )


def test_risk_score_is_rounded_half_up(spark):
    z_scores_df = create_literal_df(spark, [(5.049,), (5.05,)], "z_score double")
    assert collect_rows(z_scores_df.select(rules.ABNORMAL.risk_score())) == [
        (0.5,),
        (0.51,),
    ]


def test_exceeding_50_claims_in_a_window_flags_every_provider_claim_once(tables):
    tables.add(
        raw_outpatient=[
            *make_provider_claims("at the limit", [0] * 50),
            claim(provider="at the limit", claimid=None),
            *make_provider_claims(None, [0] * 51),
            *make_provider_claims("busy", [0] * 50 + [29] + [30] * 52 + [60]),
            claim(provider="busy", claimstartdt=None),
        ]
    )
    high_frequency_df = rules.find_high_frequency_claims(tables.inputs.claims)
    assert_same_rows(
        collect_rows(
            high_frequency_df,
            "provider",
            "busy_windows",
            "peak_claims",
            "in_busy_window",
        ),
        [("busy", 2, 52, True)] * 103 + [("busy", 2, 52, False)] * 2,
    )


def test_windows_support_dates_before_unix_epoch(tables):
    tables.add(raw_outpatient=[claim(claimstartdt="1969-12-31")])
    [window] = collect_rows(
        rules.aggregate_provider_windows(tables.inputs.claims),
        "window_start",
        "window_end",
    )
    assert list(map(str, window)) == ["1969-12-02", "1970-01-01"]


def test_only_sliding_windows_detect_burst_spanning_two_tumbling_windows(tables):
    tables.add(
        raw_outpatient=[
            *[
                claim(start=start, provider="straddles", beneid="B")
                for start in [10, 39] * 25
            ],
            claim(start=20, provider="straddles"),
            claim(start=9, provider="straddles"),
            *make_provider_claims("a day too long", [10] * 26 + [40] * 25),
        ]
    )
    inputs = tables.inputs
    assert collect_rows(rules.find_high_frequency_sliding_windows(inputs.claims)) == [
        ("straddles", day(39), 51, 2)
    ]
    cross_window_df = rules.find_cross_window_claims(inputs.claims)
    assert (
        collect_rows(cross_window_df, "provider", "fixed_peak", "any_peak")
        == [("straddles", 27, 51)] * 52
    )

    curated_df = inputs.stored_curated()
    high_frequency_filter = "flag_type = 'HIGH_FREQ_PROVIDER'"
    assert build_flags(curated_df).filter(high_frequency_filter).isEmpty()
    sliding_flags_df = build_flags(curated_df, RuleThresholds(any_window=True)).filter(
        high_frequency_filter
    )
    assert_same_rows(
        collect_rows(sliding_flags_df, "claimid"),
        collect_rows(cross_window_df, "claimid"),
    )


def test_flags_are_deduplicated_by_claim_and_rule_keeping_min_row(tables):
    tables.add(
        raw_outpatient=[
            claim(
                claimid=claimid, provider="P", beneid="B", attendingphysician=physician
            )
            for claimid, physician in [
                ("C", "a"),
                ("C", "Z"),
                (None, "a"),
                (None, None),
            ]
        ]
    )
    flags_df = build_flags(
        tables.inputs.stored_curated(), RuleThresholds(peak_claims=1)
    )
    assert flags_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in FLAGGED
    ]
    assert_same_rows(
        collect_rows(
            flags_df, "claimid", "attendingphysician", "flag_description", "risk_score"
        ),
        [
            (claimid, physician, rule.description, risk_score)
            for claimid, physician in [("C", "Z"), (None, None)]
            for rule, risk_score in [
                (rules.DUPLICATE, 0.7),
                (rules.HIGH_FREQUENCY, 0.8),
            ]
        ],
    )


def test_selecting_only_billing_columns_produces_same_flags(tables):
    curated_df = add_edge_case_rows(tables).inputs.stored_curated()
    billing_flags_df = build_flags(curated_df.select(*BILLING_COLUMNS)).drop(
        "flagged_at"
    )
    assert_same_rows(
        collect_rows(billing_flags_df),
        collect_rows(build_flags(curated_df), *billing_flags_df.columns),
    )
