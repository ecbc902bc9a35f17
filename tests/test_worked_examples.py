"""Test audits, rule checks, reports and streaming jobs against hand-computed results."""

import math
from datetime import date
from functools import partial

import pytest

from claimsift.jobs import JOBS
from claimsift.schemas import AMOUNT, FEATURES
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import (
    Tables,
    claim,
    day,
    make_label,
    make_timestamp,
    make_stage_row,
    make_stay,
    make_stump,
)

DUPLICATE = "DUPLICATE_CLAIM"
ABNORMAL = "ABNORMAL_AMOUNT"
BUSY = "HIGH_FREQ_PROVIDER"
JANUARY_START = date(2024, 1, 1)

# The active model's score for amounts of 100 or more. Lower amounts score exactly 0.5.
HIGH_FRAUD_PROBABILITY = 1 / (1 + math.exp(-2))

# One stay of 1,600 among 15 stays of 0 (mean 100) has a z-score of 3.75 and a risk score of 0.38.
BASELINE_STAYS = [make_stay(0, 1, amount=0.0, provider="calm") for _ in range(15)]
HIGH_COST_STAY = make_stay(0, 1, amount=1600.0, provider="dear", claimid="dear")

FLAGGED_CLAIM_TABLES = {
    "raw_inpatient": [
        *(row | {"beneid": None} for row in BASELINE_STAYS),
        HIGH_COST_STAY,
    ],
    "raw_outpatient": [
        *(
            claim(120.0, provider="twice", beneid="B", claimid=claim_id)
            for claim_id in ("T1", "T2", None)
        ),
        *(
            claim(
                80.0 if n < 30 else 120.0, start=20, provider="busy", claimid=f"busy{n}"
            )
            for n in range(51)
        ),
    ],
    "raw_labels": [
        make_label("twice"),
        make_label("busy", "No"),
        make_label("idle"),
        *[make_label("calm", "No")] * 2,
    ],
    "model_trees": [make_stump(0, 100, 0, 2), make_stump(0, 100, 2, 0, model_name="b")],
}
# During curation, the duplicate label fans the 15 baseline stays out to 30 rows, so the high-cost
# stay has a z-score of 30 / sqrt(31). Those rows have a null beneid and aren't flagged as duplicates.
HIGH_COST_RISK_SCORE = 0.54

STAGING_TABLES = {
    "fraud_alerts_stage": [
        make_stage_row(
            0.5,
            claimid="A",
            flagged_at=make_timestamp(seconds=-90.5),
            attendingphysician="X",
        ),
        make_stage_row(
            0.7,
            claimid="A",
            loaded_at=make_timestamp(minutes=10, seconds=-1),
            attendingphysician="D",
            is_fraud=1,
        ),
        make_stage_row(
            0.9,
            claimid="A",
            provider="Q",
            loaded_at=make_timestamp(minutes=10),
            attendingphysician="D",
            operatingphysician="D",
        ),
        make_stage_row(
            0.8,
            claimid="B",
            loaded_at=make_timestamp(1),
            claimstartdt=day(30),
            operatingphysician="D",
        ),
        make_stage_row(
            0.6,
            claimid="B",
            loaded_at=make_timestamp(1),
            flag_type=None,
            claimstartdt=None,
            **{AMOUNT: None},
        ),
        make_stage_row(
            0.6,
            claimid="B",
            loaded_at=make_timestamp(1),
            risk_score=0.5,
            claimstartdt=day(30),
        ),
        make_stage_row(None, claimid=None, loaded_at=make_timestamp(1)),
    ]
}


def make_alert_sweep_row(score_threshold, risk_threshold):
    """Build the expected sweep row for the given percentage thresholds.

    Risk scores of 0.54 and 0.7 are excluded at a risk threshold of 70. Fraud scores of 0.5 are
    excluded at a score threshold of 50, and all fraud scores are excluded at 90.
    """
    high_freq_count = 51 if score_threshold < 50 else 21 if score_threshold < 90 else 0
    duplicate_count, abnormal_count = (
        (2, 1) if high_freq_count and risk_threshold < 70 else (0, 0)
    )
    provider_count = sum(map(bool, (high_freq_count, duplicate_count, abnormal_count)))
    hit_rate = (
        duplicate_count / (high_freq_count + duplicate_count)
        if high_freq_count
        else None
    )
    return (
        score_threshold,
        risk_threshold,
        high_freq_count + duplicate_count + abnormal_count,
        provider_count,
        high_freq_count + duplicate_count,
        duplicate_count,
        hit_rate,
    )


# Maps each job name to its input tables and complete expected output.
EXAMPLES = {
    "claim_type_stats": (
        {
            "raw_inpatient": [*BASELINE_STAYS, HIGH_COST_STAY],
            "raw_outpatient": [claim(None)],
        },
        [("INPATIENT", 16, 100.0, 400.0), ("OUTPATIENT", 1, 0.0, None)],
    ),
    "flag_summary_by_rule": (
        FLAGGED_CLAIM_TABLES,
        [
            (DUPLICATE, 2, 0.7, 120.0, 1),
            (ABNORMAL, 1, HIGH_COST_RISK_SCORE, 1600.0, 1),
            (BUSY, 51, 0.8, 96.47, 1),
        ],
    ),
    "high_risk_counts": (
        FLAGGED_CLAIM_TABLES,
        [
            (2024, 1, DUPLICATE, 3, 3, 360.0),
            (2024, 1, ABNORMAL, 1, 1, 1600.0),
            (2024, 2, BUSY, 51, 21, 2520.0),
        ],
    ),
    "reconcile_layer_counts": (
        FLAGGED_CLAIM_TABLES,
        [
            ("raw", 70, 69, 6880.0),
            ("curated", 85, 69, 6880.0),
            ("flagged", 55, 54, 6880.0),
            ("scored", 55, 54, 6880.0),
            ("stage", 24, 24, 4360.0),
            ("alerts", 24, 24, 4360.0),
        ],
    ),
    "rule_overlap": (
        FLAGGED_CLAIM_TABLES,
        [
            (False, False, False, 15, 0.0, 0),
            (True, False, False, 2, 240.0, 2),
            (False, True, False, 1, 1600.0, 0),
            (False, False, True, 51, 4920.0, 0),
        ],
    ),
    "rule_precision_recall": (
        FLAGGED_CLAIM_TABLES,
        [
            (DUPLICATE, 1, 0, 1, 2, 1.0, 0.5),
            (ABNORMAL, 0, 0, 2, 2, None, 0.0),
            (BUSY, 0, 1, 2, 1, 0.0, 0.0),
            ("ANY", 1, 1, 1, 1, 0.5, 0.5),
        ],
    ),
    "sweep_rule_thresholds": (
        FLAGGED_CLAIM_TABLES,
        [
            (DUPLICATE, 1, 3, 1, 1),
            *((DUPLICATE, threshold, 0, 0, 0) for threshold in (2, 3, 4)),
            *((ABNORMAL, threshold, 1, 1, 0) for threshold in (2, 3)),
            *((ABNORMAL, threshold, 0, 0, 0) for threshold in (4, 5)),
            *((BUSY, threshold, 51, 1, 0) for threshold in (25, 50)),
            *((BUSY, threshold, 0, 0, 0) for threshold in (100, 200)),
        ],
    ),
    "sweep_alert_thresholds": (
        FLAGGED_CLAIM_TABLES,
        [
            make_alert_sweep_row(score, risk)
            for score in range(10, 100, 10)
            for risk in (30, 50, 70)
        ],
    ),
    "monthly_flag_rates": (
        FLAGGED_CLAIM_TABLES,
        [
            (2024, 1, DUPLICATE, 18, 2, 2 / 18, None),
            (2024, 1, ABNORMAL, 18, 1, 1 / 18, None),
            (2024, 1, BUSY, 18, 0, 0.0, None),
            (2024, 2, DUPLICATE, 51, 0, 0.0, 2 / 18),
            (2024, 2, ABNORMAL, 51, 0, 0.0, 1 / 18),
            (2024, 2, BUSY, 51, 51, 1.0, 0.0),
        ],
    ),
    "provider_risk_profile": (
        FLAGGED_CLAIM_TABLES,
        [
            ("calm", 30, 0, 0.0, 0, 0, 0, 0, 0, None),
            ("dear", 1, 1, 1600.0, None, 0, 1, 0, 1, HIGH_FRAUD_PROBABILITY),
            ("twice", 3, 1, 360.0, 1, 3, 0, 0, 2, HIGH_FRAUD_PROBABILITY),
            ("busy", 51, 51, 4920.0, 0, 0, 0, 51, 21, HIGH_FRAUD_PROBABILITY),
        ],
    ),
    "compare_model_alerts": (
        FLAGGED_CLAIM_TABLES,
        [
            ("dear", ABNORMAL, "dear", HIGH_FRAUD_PROBABILITY, 0.5, "DROPPED"),
            *(
                (claim_id, DUPLICATE, "twice", HIGH_FRAUD_PROBABILITY, 0.5, "DROPPED")
                for claim_id in ("T1", "T2")
            ),
            *(
                (f"busy{n}", BUSY, "busy", 0.5, HIGH_FRAUD_PROBABILITY, "RAISED")
                for n in range(30)
            ),
            *(
                (f"busy{n}", BUSY, "busy", HIGH_FRAUD_PROBABILITY, 0.5, "DROPPED")
                for n in range(30, 51)
            ),
        ],
    ),
    # Of the 24 labelled claims with the high score, 3 are fraudulent.
    "expected_loss_by_provider": (
        FLAGGED_CLAIM_TABLES,
        [
            ("twice", 2, 240.0, 30.0),
            ("busy", 21, 2520.0, 315.0),
            ("dear", 1, 1600.0, 200.0),
        ],
    ),
    # A second high-cost outpatient claim and a duplicate stay arrive at midnight on January 1.
    "flag_changes_between_runs": (
        {
            "raw_inpatient": [
                *BASELINE_STAYS,
                HIGH_COST_STAY,
                BASELINE_STAYS[0] | {"received_at": make_timestamp(349)},
            ],
            "raw_outpatient": [
                *(claim(0.0) for _ in range(15)),
                claim(
                    1600.0, claimid="visit", received_at=make_timestamp(349, seconds=-1)
                ),
                claim(1600.0, received_at=make_timestamp(349)),
            ],
        },
        [
            ("visit", ABNORMAL, "WITHDRAWN", 0.38, None),
            ("dear", ABNORMAL, "RERATED", 0.38, 0.39),
            (BASELINE_STAYS[0]["claimid"], DUPLICATE, "ADDED", None, 0.7),
        ],
    ),
    "claim_arrival_lag": (
        {
            "raw_outpatient": [
                claim(None, received_at=make_timestamp(-18)),
                *(
                    claim(received_at=make_timestamp(14, seconds=seconds))
                    for seconds in (-1, 0, 1)
                ),
                claim(claimstartdt="NA"),
            ]
        },
        [
            ("OUTPATIENT", JANUARY_START, -1, 1, 0.0, 0.25),
            ("OUTPATIENT", JANUARY_START, 0, 1, 100.0, 0.5),
            ("OUTPATIENT", JANUARY_START, 1, 2, 200.0, 1.0),
        ],
    ),
    "cross_provider_duplicates": (
        {
            "raw_inpatient": [make_stay(0, 1, amount=None, beneid="B", provider="p")],
            "raw_outpatient": [
                claim(amount, beneid="B", provider=provider)
                for amount in (0.0, 5.0)
                for provider in ("P", "P", None)
            ],
        },
        [("B", day(0), 0.0, ["P", "p"], 2, 3)],
    ),
    # The median is 100 and the median absolute deviation is 10, so the outlier threshold is a
    # deviation between 51 and 52.
    "flag_robust_outliers": (
        {
            "raw_outpatient": [
                *(
                    claim(float(amount), provider="P", claimid=str(amount))
                    for amount in (48, 90, 95, 105, 110, 151)
                ),
                *(claim(amount, provider="steady") for amount in (1.0, 1.0, 9000.0)),
            ]
        },
        [("48", "P", "OUTPATIENT", 48.0, 100.0, 10.0, 0.6745 * 5.2)],
    ),
    # The shared patient's risk score remains 0.5.
    "propagate_fraud_risk": (
        {
            "raw_outpatient": [
                *(claim(provider=provider, beneid="B") for provider in "PPQ"),
                claim(provider="R"),
            ],
            "raw_labels": [
                make_label("P", " yes "),
                make_label("P", "No"),
                make_label("R", "\tYes"),
            ],
        },
        [("P", 1, 1, 0.575), ("Q", 0, 1, 0.425), ("R", 0, 1, 0.0)],
    ),
    "feature_drift": (
        {"raw_outpatient": [claim(1.0), claim(2.0), claim(2.0), claim(2.0, start=20)]},
        [
            (
                2024,
                month,
                feature,
                row_count,
                row_count * is_missing,
                distance if feature == AMOUNT else 0.0,
            )
            for month, row_count, distance in ((1, 3, 1 / 3 - 1 / 4), (2, 1, 1 / 4))
            for feature, is_missing in zip(FEATURES, (0, 1, 0, 0, 1, 1))
        ],
    ),
    # Day one sets the baseline (mean 10, standard deviation 2) used to score all of day two.
    "stream_abnormal_amounts": (
        {
            "raw_outpatient": [
                *(
                    claim(amount, received_at=make_timestamp(1, seconds=-1))
                    for amount in (8.0, 10.0, 12.0)
                ),
                *(
                    claim(
                        amount,
                        claimid=None,
                        provider="P",
                        received_at=make_timestamp(1),
                    )
                    for amount in (16.0, 17.0, None)
                ),
            ]
        },
        [
            (None, "OUTPATIENT", "P", make_timestamp(1), 17.0, 3, 3.5),
            (None, "OUTPATIENT", "P", make_timestamp(1), 0.0, 3, 5.0),
        ],
    ),
    "audit_stage_loads": (
        STAGING_TABLES,
        [(day(0), 3, 1, 1, 1, 90), (day(1), 4, 2, 2, 0, None)],
    ),
    "physician_alert_summary": (STAGING_TABLES, [("D", 1, 2, 2, 2, 0.9)]),
    "alert_report_drilldown": (
        STAGING_TABLES,
        [
            ("month", DUPLICATE, 2024, 1, 2, 0.8, 200.0, 2, 1),
            ("month", DUPLICATE, 2024, 2, 2, 0.7, 200.0, 1, 0),
            ("year", DUPLICATE, 2024, None, 4, 0.75, 400.0, 2, 1),
            ("rule", DUPLICATE, None, None, 4, 0.75, 400.0, 2, 1),
            *(
                (level, None, None, None, 1, 0.6, 0.0, 1, 0)
                for level in ("month", "year", "rule")
            ),
            ("total", None, None, None, 5, 0.72, 400.0, 2, 1),
        ],
    ),
    "stream_first_alerts": (
        STAGING_TABLES,
        [
            ("A", DUPLICATE, "P", 0.7, 0.7, make_timestamp(minutes=10, seconds=-1)),
            ("B", DUPLICATE, "P", 0.7, 0.8, make_timestamp(1)),
            ("B", None, "P", 0.7, 0.6, make_timestamp(1)),
        ],
    ),
    "stream_summary_report": (
        STAGING_TABLES,
        [(DUPLICATE, 4, 0.75, 100.0, 2, 1), (None, 1, 0.6, None, 1, 0)],
    ),
    "stream_task_intervals": (
        STAGING_TABLES,
        [
            (make_timestamp(), 2, 1, 0),
            (make_timestamp(minutes=10), 1, 1, 1),
            (make_timestamp(1), 4, 3, 1),
        ],
    ),
}


def check_example(spark, folder, name):
    input_tables, expected = EXAMPLES[name]
    assert_same_rows(
        collect_rows(
            JOBS[name](spark, Tables(spark, folder / name).add(**input_tables).dir)
        ),
        expected,
    )


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_expected_rows(spark, tmp_path, side_by_side, name):
    side_by_side(partial(check_example, spark, tmp_path), name)
