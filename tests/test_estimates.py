"""Test that approximate results stay within their documented error bounds."""

from collections import defaultdict

import numpy as np

from claimsift.operators import sketches
from claimsift.plans import estimates
from tests.comparing import collect_rows, fetch_sql_rows
from tests.made_up import claim, make_timestamp


def test_patient_estimates_are_close_to_exact_counts(spark, sample_dir):
    exact = fetch_sql_rows(
        sample_dir,
        "claims",
        """
        SELECT provider, period, count(*), count(DISTINCT beneid)
        FROM (SELECT *, unnest([strftime(claimstartdt, '%Y-%m'), strftime(claimstartdt, '%Y'),
                                'all']) AS period FROM result)
        WHERE provider IS NOT NULL AND beneid IS NOT NULL AND claimstartdt IS NOT NULL
        GROUP BY ALL
        """,
    )
    estimated = collect_rows(estimates.approx_unique_patients(spark, sample_dir))
    for (*actual, estimate), (*expected, exact_count) in zip(
        sorted(estimated), sorted(exact), strict=True
    ):
        assert actual == expected
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_high_cardinality_sketch_is_compact_accurate_and_order_independent(tables):
    rows = [
        claim(start=n % 60, provider="P", beneid=str(n % 20_001)) for n in range(30_000)
    ]
    claims_df = tables.add(
        raw_outpatient=[*rows, claim(provider="Q", beneid="")]
    ).inputs.claims

    def estimate_patient_counts(df):
        monthly_df = sketches.build_monthly_patient_sketches(df)
        assert (
            max(len(sketch) for (sketch,) in collect_rows(monthly_df, "patients"))
            < 17_000
        )
        return {
            row[:2]: row[3]
            for row in collect_rows(sketches.estimate_patients_by_period(monthly_df))
        }

    patient_counts = estimate_patient_counts(claims_df)
    assert (
        abs(patient_counts["P", "all"] - 20_001) < 500
        and patient_counts["Q", "all"] == 1
    )
    assert (
        estimate_patient_counts(claims_df.union(claims_df).repartition(5))
        == patient_counts
    )


def test_percentile_rank_error_is_within_one_permille(spark, sample_dir):
    query = (
        "SELECT claim_type, year(claimstartdt), month(claimstartdt), amount FROM result"
    )
    amounts_by_group = defaultdict(list)
    for *group, amount in fetch_sql_rows(sample_dir, "claims", query):
        amounts_by_group[tuple(group)].append(amount)
    estimated = collect_rows(estimates.approx_amount_quantiles(spark, sample_dir))
    assert len(estimated) == 5 * len(amounts_by_group)
    for *group, permille, row_count, estimate in estimated:
        values = np.array(amounts_by_group[tuple(group)])
        assert row_count == len(values) and estimate in values
        assert (values < estimate).sum() <= (permille + 1) / 1000 * row_count + 1
        assert (values <= estimate).sum() >= (permille - 1) / 1000 * row_count - 1


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, tables, output_dir
):
    later_arrival = {"received_at": make_timestamp(400)}
    history = [claim(-0.0, provider="old") for _ in range(20_000)]
    duplicates = [
        claim(None, provider="old", beneid=row["beneid"], **later_arrival)
        for row in history[:5000]
    ]
    unseen = [claim(provider="new", **later_arrival) for _ in range(5000)]
    tables.add(
        raw_outpatient=[
            *history,
            *duplicates,
            *unseen,
            claim(provider=None, **later_arrival),
        ]
    )
    screened_df = estimates.screen_duplicate_candidates(spark, tables.dir, output_dir)
    results = collect_rows(screened_df, "provider", "maybe_seen")
    assert len(results) == 10_000
    assert results.count(("old", True)) == 5000 and results.count(("new", True)) <= 50

    filter_files_df = spark.read.format("binaryFile").load(
        f"{output_dir}/service_filter.parquet"
    )
    assert sum(size for (size,) in collect_rows(filter_files_df, "length")) < 4 * len(
        history
    )


def test_bloom_filter_matches_nothing_without_history(spark, tables):
    tables.add(raw_outpatient=[claim(received_at=make_timestamp(400))] * 2)
    screened_df = estimates.screen_duplicate_candidates(spark, tables.dir)
    assert collect_rows(screened_df, "new_rows", "maybe_seen") == [(2, False)]
