"""Probabilistic sketches for approximate queries without rescanning all claims."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.operators.curation import with_claim_month
from claimsift.schemas import AMOUNT, SERVICE_KEY

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
_PATIENT_SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000

# Each service key sets two bits in each 64-bit word of one block. At 16 keys per block, this uses
# two bytes per key and gives a false positive rate of about 0.2%.
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
_SERVICES_PER_BLOCK = 16


def build_monthly_patient_sketches(claims: DataFrame) -> DataFrame:
    """Count claims and build a HyperLogLog sketch of patient IDs per provider and month."""
    valid_claims = claims.dropna(subset=["provider", "beneid", "claimstartdt"])
    # Hash the IDs first because the sketch ignores empty strings.
    patient_sketch = F.hll_sketch_agg(F.xxhash64("beneid"), _PATIENT_SKETCH_BITS)
    return valid_claims.groupBy(
        "provider", F.trunc("claimstartdt", "month").alias("service_month")
    ).agg(F.count("*").alias("claim_rows"), patient_sketch.alias("patients"))


def estimate_patients_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per provider by month, by year and overall."""
    month = F.col("service_month").cast("string")
    periods = F.array(month.substr(1, 7), month.substr(1, 4), F.lit("all"))
    exploded = sketches.withColumn("claim_period", F.explode(periods))
    # An unmerged sketch's estimate depends on update order. A self-union forces estimation from
    # the registers alone, which makes the result independent of row order.
    merged_sketch = F.hll_union_agg("patients")
    return exploded.groupBy("provider", "claim_period").agg(
        F.sum("claim_rows").alias("claim_rows"),
        F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch)).alias(
            "approx_patients"
        ),
    )


def estimate_amount_percentiles(
    claims: DataFrame, permilles: Sequence[int] = (250, 500, 750, 990, 999)
) -> DataFrame:
    """Compute approximate amount percentiles per claim type and month."""
    group_columns = ["claim_type", "claim_year", "claim_month"]
    probabilities = [permille / 1000 for permille in permilles]
    monthly_stats = (
        with_claim_month(claims)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("claim_rows"),
            F.percentile_approx(AMOUNT, probabilities, _PERCENTILE_ACCURACY).alias(
                "amounts"
            ),
        )
    )
    exploded = monthly_stats.select(
        "*", F.posexplode("amounts").alias("place", "approx_amount")
    )
    permille = F.lit(list(permilles))[F.col("place")].alias("permille")
    return exploded.select(*group_columns, permille, "claim_rows", "approx_amount")


def build_service_bloom_filter(history: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter (Putze, Sanders and Singler, 2007) of services in ``history``.

    The filter is a table with one row per block. It is built by aggregation and probed with a join,
    so it never has to fit on one machine. Each row stores the total block count in ``blocks``.
    """
    num_services = history.agg(
        F.approx_count_distinct(F.xxhash64(*SERVICE_KEY))
    ).first()[0]
    num_blocks = max(1, math.ceil(num_services / _SERVICES_PER_BLOCK))
    return (
        _with_bloom_bits(history.dropna(subset=SERVICE_KEY), num_blocks)
        .groupBy("block")
        .agg(
            F.lit(num_blocks).cast("long").alias("blocks"),
            *[F.bit_or(f"{word}_mark").alias(word) for word in _WORD_COLUMNS],
        )
    )


def probe_service_bloom_filter(claims: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Test each distinct service key in ``claims`` for membership in ``bloom_filter``.

    False positives are possible, but false negatives are not.
    """
    first_row = bloom_filter.select("blocks").first()
    services = (
        claims.dropna(subset=SERVICE_KEY)
        .groupBy(*SERVICE_KEY)
        .agg(F.count("*").alias("new_rows"))
    )
    joined = _with_bloom_bits(services, first_row.blocks if first_row else 1).join(
        bloom_filter, "block", "left"
    )
    all_bits_set = " AND ".join(
        f"({word} & {word}_mark) <=> {word}_mark" for word in _WORD_COLUMNS
    )
    probe_results = joined.select(
        *services.columns, F.expr(all_bits_set).alias("maybe_seen")
    )
    return probe_results.withColumnRenamed(AMOUNT, "amount")


def _with_bloom_bits(services: DataFrame, num_blocks: int) -> DataFrame:
    """Add each service key's block index and a bitmask for each word in the block."""
    hashed = services.withColumns(
        {
            "block": F.pmod(F.xxhash64(*SERVICE_KEY), F.lit(num_blocks)),
            "bits": F.xxhash64(F.lit("bits"), *SERVICE_KEY),
        }
    )

    def build_bitmask(hash_index: int) -> Column:
        return F.expr(f"shiftleft(1L, int(shiftright(bits, {6 * hash_index}) & 63))")

    return hashed.withColumns(
        {
            f"{word}_mark": build_bitmask(2 * i).bitwiseOR(build_bitmask(2 * i + 1))
            for i, word in enumerate(_WORD_COLUMNS)
        }
    )
