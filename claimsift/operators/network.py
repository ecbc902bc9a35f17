"""Graph analysis of providers connected by shared physicians and patients.

All operations use provider-physician and provider-patient edges. Provider pairs are never
enumerated, since a single high-degree physician would produce a quadratic number of them.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from claimsift.functions.numbers import zero_if_null, total
from claimsift.operators.components import connected_components
from claimsift.operators.joins import RepeatedJoin, lookup_join
from claimsift.sources.batch_tables import AppendTable
from claimsift.workspace import materialize, create_temp_dir

# BFS prunes visited edges once they make up half of the edges and number at least this many.
_PRUNE_THRESHOLD = 100_000


def build_provider_patient_edges(claims: DataFrame) -> DataFrame:
    """Return the distinct non-null (provider, patient) pairs."""
    return claims.select("provider", "beneid").dropna().distinct()


def find_provider_rings(claims: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each provider to a ring: its connected component in the shared-physician graph."""
    providers, edges = _build_physician_graph(claims)
    # Linking to one representative provider per physician gives the same components as all pairs.
    components = connected_components(edges.select("provider", "least_provider"))
    members = (
        providers.join(
            components.withColumnRenamed("node", "provider"), "provider", "left"
        )
        .join(labels, "provider", "left")
        .select(
            "provider",
            "is_fraud",
            F.coalesce("component", "provider").alias("component"),
        )
    )
    members = materialize(members)
    ring_stats = members.groupBy("component").agg(
        F.min("provider").alias("ring_id"),
        F.count("*").alias("ring_size"),
        total("is_fraud").alias("fraudulent_members"),
    )
    return lookup_join(members, ring_stats, ["component"]).drop("component", "is_fraud")


def compute_distances_to_fraud(claims: DataFrame, labels: DataFrame) -> DataFrame:
    """Find each provider's nearest fraudulent provider and its distance in shared-physician hops.

    Runs a multi-source breadth-first search (BFS) from all fraudulent providers until the frontier
    is empty. The edges are not reshuffled, so each hop shuffles only the frontier, at most twice,
    and writes it once.
    """
    providers, edges = _build_physician_graph(claims)
    spark = claims.sparkSession
    # One batch per BFS level, holding the edges of the providers reached at that hop.
    levels = AppendTable(
        spark,
        create_temp_dir(spark),
        "provider string, physician string, nearest_fraudulent string",
    )
    fraud_seeds = labels.filter("is_fraud = 1").selectExpr(
        "provider", "provider AS nearest_fraudulent"
    )
    edges = edges.select("provider", "physician")
    hops = 0
    frontier_size = _materialize_level(
        levels, 0, lookup_join(edges, fraud_seeds, ["provider"])
    )
    while frontier_size:
        visited_count = 0
        prune_threshold = max(edges.count() // 2, _PRUNE_THRESHOLD)
        with RepeatedJoin(edges) as edge_join:
            while frontier_size and visited_count < prune_threshold:
                visited_count, hops = visited_count + frontier_size, hops + 1
                frontier_size = _materialize_level(
                    levels, hops, _expand_frontier(levels, hops, edge_join)
                )
        if frontier_size:
            edges = materialize(
                edges.join(levels.read(), ["provider", "physician"], "anti")
            )

    reached = levels.read_batches(range(1, hops + 1)).drop("physician").distinct()
    reached = reached.unionByName(fraud_seeds.withColumn("batch", F.lit(0)))
    distances = providers.join(reached, "provider", "left")
    return distances.selectExpr("provider", "int(batch) AS hops", "nearest_fraudulent")


def propagate_risk(
    claims: DataFrame,
    labels: DataFrame,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Propagate fraud risk between providers and patients, as in personalised PageRank.

    Each iteration sets a patient's risk to the mean risk of their providers. A provider's risk is
    then the mean over its patients, blended with its own fraud label at weight ``restart_prob``.
    """
    edges = materialize(build_provider_patient_edges(claims))
    patient_counts = edges.groupBy("provider").agg(F.count("*").alias("patient_count"))
    labelled = patient_counts.join(labels, "provider", "left")
    providers = materialize(
        labelled.select(
            "provider", zero_if_null("is_fraud").alias("start_risk"), "patient_count"
        )
    )
    risks = providers.withColumn("risk", F.col("start_risk").cast("double"))
    mean_risk = F.avg("risk").alias("risk")
    blended_risk = restart_prob * F.col("start_risk") + (1 - restart_prob) * F.col(
        "risk"
    )
    with RepeatedJoin(edges) as edge_join:
        for _ in range(iterations):
            patient_messages = edge_join.to(
                risks.select("provider", "risk"), "provider"
            )
            provider_messages = edge_join.to(
                patient_messages.groupBy("beneid").agg(mean_risk), "beneid"
            )
            provider_means = providers.join(
                provider_messages.groupBy("provider").agg(mean_risk), "provider"
            )
            risks = materialize(provider_means.withColumn("risk", blended_risk))
    return risks.withColumnRenamed("risk", "network_risk")


def _materialize_level(levels: AppendTable, hops: int, edges: DataFrame) -> int:
    """Write a BFS level and return its edge count, observed during the write."""
    observation = Observation()
    levels.append(hops, edges.observe(observation, F.count("*").alias("links")))
    return observation.get["links"]


def _expand_frontier(
    levels: AppendTable, hops: int, edge_join: RepeatedJoin
) -> DataFrame:
    nearest = F.min("nearest_fraudulent").alias("nearest_fraudulent")
    neighbours = edge_join.to_groups(
        levels.read_batches([hops - 1]), "physician", nearest
    )
    # The graph is undirected, so any visited neighbour is in one of the last two levels.
    recent_levels = levels.read_batches(range(max(hops - 2, 0), hops))
    candidates = recent_levels.unionByName(neighbours, allowMissingColumns=True)
    visited_count = F.count("batch").alias("known")
    return edge_join.to_groups(candidates, "provider", nearest, visited_count).filter(
        "known = 0"
    )


def _build_physician_graph(claims: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all providers and their edges to physicians shared by multiple providers."""
    physician = F.explode(F.array("attendingphysician", "operatingphysician")).alias(
        "physician"
    )
    provider_claims = claims.filter(F.col("provider").isNotNull())
    all_edges = materialize(provider_claims.select("provider", physician).distinct())
    physicians = all_edges.groupBy("physician").agg(
        F.min("provider").alias("least_provider"), F.count("*").alias("providers")
    )
    shared_physicians = physicians.filter("providers > 1").drop("providers")
    shared_edges = materialize(lookup_join(all_edges, shared_physicians, ["physician"]))
    return all_edges.select("provider").distinct(), shared_edges
