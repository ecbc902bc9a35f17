"""Test billing pattern detection beyond the three rules against manual and brute-force results."""

import random
import statistics
from itertools import combinations

import pytest

from claimsift.operators.shared_patients import find_providers_sharing_patients
from claimsift.plans import detection
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import claim, day, make_label, patient, make_stay


def make_provider_chain(providers):
    """Build claims that link each provider to the next through a shared physician."""
    return [
        claim(
            provider=provider,
            attendingphysician=f"D{n}",
            operatingphysician=f"D{n + 1}",
        )
        for n, provider in enumerate(providers)
    ]


def test_redelivered_claim_has_no_excess_amount(spark, tables):
    rebilled = [claim(40.0, provider=None, beneid=None) for _ in range(3)]
    tables.add(raw_outpatient=[claim()] * 2 + rebilled)
    groups_df = detection.duplicate_claim_groups(spark, tables.dir)
    assert dict(collect_rows(groups_df, "occurrence_count", "excess_amount")) == {
        2: 0.0,
        3: 80.0,
    }


def test_resubmissions_are_one_to_three_days_apart(spark, tables):
    starts = [("A", 0), ("A", 0), ("B", 0), ("C", 3), ("D", 7), ("D", 8), (None, 9)]
    tables.add(
        raw_outpatient=[
            claim(claimid=claim_id, start=start, provider="P", beneid="B")
            for claim_id, start in starts
        ]
    )
    pairs_df = detection.near_duplicate_claims(spark, tables.dir)
    assert_same_rows(
        collect_rows(pairs_df, "first_claimid", "second_claimid", "days_apart"),
        [("A", "C", 3), ("B", "C", 3)],
    )


def test_flags_claims_strictly_after_earliest_death_date(spark, tables):
    tables.add(
        raw_beneficiary=[
            patient("B", dod=dod) for dod in ("NA", str(day(9)), str(day(5)))
        ],
        raw_outpatient=[claim(start=start, beneid="B") for start in (5, 6)],
    )
    flagged_df = detection.claims_after_death(spark, tables.dir)
    assert collect_rows(flagged_df, "death_date", "days_after_death") == [(day(5), 1)]


def test_matches_visits_strictly_within_stays_of_any_length(spark, tables):
    max_date_range = {"admissiondt": "0001-01-01", "dischargedt": "9999-12-31"}
    tables.add(
        raw_inpatient=[
            make_stay(0, 20, claimid="short", beneid="B"),
            make_stay(0, 0, claimid="endless", beneid="B", **max_date_range),
            make_stay(20, 0, beneid="B"),
            make_stay(0, 20, beneid=None),
        ],
        raw_outpatient=[
            claim(start=n, beneid=beneid)
            for n in (0, 1, 19, 20)
            for beneid in ("B", None)
        ],
    )
    assert_same_rows(
        collect_rows(
            detection.visits_during_stays(spark, tables.dir),
            "stay_claimid",
            "visit_date",
        ),
        [("short", day(1)), ("short", day(19))]
        + [("endless", day(n)) for n in (0, 1, 19, 20)],
    )


def test_merges_overlapping_stays_into_one_episode(spark, tables):
    intervals = [(0, 10), (2, 3), (10, 12), (13, 13), (43, 44), (75, 76), (90, 80)]
    tables.add(
        raw_inpatient=[make_stay(*interval, beneid="B") for interval in intervals]
    )
    episodes_df = detection.stay_episodes_and_readmissions(spark, tables.dir)
    assert_same_rows(
        collect_rows(episodes_df.drop("beneid", "provider_count")),
        [
            (day(0), day(12), 3, 13, None, False),
            (day(13), day(13), 1, 0, 1, True),
            (day(43), day(44), 1, 1, 30, True),
            (day(75), day(76), 1, 1, 31, False),
        ],
    )


def test_clipping_is_numerically_stable_for_large_low_variance_amounts(spark, tables):
    amounts = [1e9 + offset / 4 for offset in [*range(40), 500, 10_000]]
    tables.add(raw_outpatient=map(claim, amounts), raw_inpatient=[claim(7.0)])
    expected = [("INPATIENT", 1, 1, 7.0, None, 0)]
    for iteration, (row_count, removed_count) in enumerate(
        [(42, 1), (41, 1), (40, 0)], start=1
    ):
        stats = (
            statistics.mean(amounts[:row_count]),
            statistics.stdev(amounts[:row_count]),
        )
        expected.append(("OUTPATIENT", iteration, row_count, *stats, removed_count))
    assert_same_rows(
        collect_rows(detection.clip_amount_outliers(spark, tables.dir)), expected
    )


@pytest.mark.parametrize("widespread_above", [1, 16, 10_000])
def test_shared_patients_match_brute_force(tables, widespread_above):
    rng = random.Random(0)
    patients_by_provider = {
        f"P{n:03}": {"everywhere", *map(str, rng.sample(range(60), rng.randrange(12)))}
        for n in range(300)
    }
    claims = [
        claim(provider=provider, beneid=beneid)
        for provider, ids in patients_by_provider.items()
        for beneid in ids
    ]
    tables.add(raw_outpatient=claims + claims[:50])
    expected = [
        (
            a,
            b,
            len(ids_a & ids_b),
            len(ids_a),
            len(ids_b),
            len(ids_a & ids_b) / len(ids_a | ids_b),
        )
        for (a, ids_a), (b, ids_b) in combinations(patients_by_provider.items(), 2)
        if len(ids_a & ids_b) >= 5
    ]
    pairs_df = find_providers_sharing_patients(
        tables.inputs.claims, widespread_above=widespread_above
    )
    assert len(expected) > 100
    assert_same_rows(collect_rows(pairs_df), expected)


def test_long_provider_chain_forms_one_ring(spark, tables):
    members = random.Random(0).sample([f"P{n:03}" for n in range(200)], 200)
    tables.add(
        raw_outpatient=[
            *make_provider_chain(members),
            claim(provider="alone"),
            *make_provider_chain([None]),
        ],
        raw_labels=[
            make_label("P007"),
            make_label("P007", "No"),
            make_label("without claims"),
        ],
    )
    assert_same_rows(
        collect_rows(detection.provider_rings(spark, tables.dir)),
        [(member, "P000", 200, 1) for member in members] + [("alone", "alone", 1, 0)],
    )


def test_hops_to_nearest_fraud_provider_break_ties_by_smallest_id(spark, tables):
    tables.add(
        raw_outpatient=[*make_provider_chain("ZbcdA"), claim(provider="alone")],
        raw_labels=[make_label("Z"), make_label("A"), make_label("without claims")],
    )
    assert_same_rows(
        collect_rows(detection.hops_to_known_fraud(spark, tables.dir)),
        [*zip("ZbcdA", [0, 1, 2, 1, 0], "ZZAAA"), ("alone", None, None)],
    )
