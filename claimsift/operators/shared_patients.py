"""Exact search for provider pairs with many shared patients, without enumerating all pairs.

This is an overlap join with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Two providers
that share ``k`` patients still share one after each excludes its ``k - 1`` highest-degree patients
(its suffix). A patient ID that appears at very many providers therefore falls into their suffixes
and generates no candidate pairs. It is only looked up afterwards, to verify the candidates
generated by other patients.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsift.operators.joins import lookup_join
from claimsift.operators.network import build_provider_patient_edges
from claimsift.operators.ordering import top_per_group
from claimsift.workspace import materialize

_PAIR_KEY = ["provider_a", "provider_b"]

# A patient's providers are paired in blocks of about this size, each with its own salted join key.
_PROVIDERS_PER_BLOCK = 256


def find_providers_sharing_patients(
    claims: DataFrame, min_shared: int = 5, widespread_above: int = 16
) -> DataFrame:
    """Return all provider pairs sharing at least ``min_shared`` patients, with their Jaccard index.

    Patients with at most ``widespread_above`` providers are cheaper to pair than to look up, so
    they always stay in the prefix. This threshold affects only performance, not the result.
    """
    edges = materialize(build_provider_patient_edges(claims))
    patient_degrees = (
        edges.groupBy("beneid").agg(F.count("*").alias("reach")).filter("reach > 1")
    )
    shared_edges = materialize(lookup_join(edges, patient_degrees, ["beneid"]))

    high_degree_edges = shared_edges.filter(F.col("reach") > widespread_above)
    suffix_patients = top_per_group(
        high_degree_edges,
        ["provider"],
        [F.desc("reach"), "beneid"],
        min_shared - 1,
        "place",
    )
    # Each list is bounded: fewer than ``min_shared`` IDs.
    suffixes = suffix_patients.groupBy("provider").agg(
        F.collect_list("beneid").alias("aside")
    )
    patient_counts = edges.groupBy("provider").agg(F.count("*").alias("patients"))
    providers = patient_counts.join(suffixes, "provider", "left")
    providers = materialize(
        providers.withColumn("aside", F.coalesce("aside", F.array()))
    )

    suffix_edges = providers.select("provider", F.explode("aside").alias("beneid"))
    candidates = materialize(
        _count_provider_pairs(
            shared_edges.join(suffix_edges, ["provider", "beneid"], "anti")
        )
    )
    pairs = _add_high_degree_patients(
        candidates, providers, high_degree_edges, min_shared
    )

    overlap = F.col("shared_patients")
    jaccard = overlap / (F.col("patients_a") + F.col("patients_b") - overlap)
    return pairs.filter(overlap >= min_shared).select(
        *_PAIR_KEY,
        "shared_patients",
        "patients_a",
        "patients_b",
        jaccard.alias("jaccard"),
    )


def _count_provider_pairs(edges: DataFrame) -> DataFrame:
    """Count shared patients per provider pair using a salted self-join of ``edges``."""
    num_blocks = F.ceil(F.col("reach") / _PROVIDERS_PER_BLOCK)
    block_id = F.pmod(F.xxhash64("provider"), num_blocks)
    all_block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    left = edges.select("beneid", block_id, "provider").toDF(
        "beneid", "block", "provider_a"
    )
    right = edges.select("beneid", all_block_ids, "provider").toDF(
        "beneid", "block", "provider_b"
    )
    pairs = left.join(right, ["beneid", "block"]).filter("provider_a < provider_b")
    return pairs.groupBy(*_PAIR_KEY).agg(F.count("*").alias("paired_by"))


def _add_high_degree_patients(
    candidates: DataFrame,
    providers: DataFrame,
    high_degree_edges: DataFrame,
    min_shared: int,
) -> DataFrame:
    """Complete each pair's overlap by matching each provider's suffix against the other's edges."""
    enriched = candidates
    for side, join_key in zip("ab", _PAIR_KEY):
        provider_attrs = providers.toDF(
            *[f"{name}_{side}" for name in providers.columns]
        )
        enriched = lookup_join(
            enriched, provider_attrs, [join_key], skewed_like=candidates
        )

    suffix_patients = F.array_union("aside_a", "aside_b")
    viable_pairs = enriched.filter(
        F.col("paired_by") + F.size(suffix_patients) >= min_shared
    )
    probes = viable_pairs.withColumn("beneid", F.explode_outer(suffix_patients))
    probe_provider = F.when(
        F.array_contains("aside_a", F.col("beneid")), F.col("provider_b")
    )
    probes = materialize(
        probes.withColumn("provider", probe_provider.otherwise(F.col("provider_a")))
    )

    probe_results = lookup_join(
        probes, high_degree_edges, ["provider", "beneid"], "left"
    )
    return probe_results.groupBy(*_PAIR_KEY, "patients_a", "patients_b").agg(
        (F.max("paired_by") + F.count("reach")).alias("shared_patients")
    )
