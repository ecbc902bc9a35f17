"""Row keys for document tables, and helpers for joining sparse results back to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsift.llm.storage import stored
from claimsift.operators.joins import HotKeys, with_possible_match


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit("")).alias("text")


def row_key() -> Column:
    """Return a 64-bit row key that also distinguishes texts with null or duplicate IDs."""
    return F.xxhash64(doc_id(), text_or_empty()).alias("row")


def wrap_documents(docs_df: DataFrame) -> DataFrame:
    """Add the ``row`` key and nest all input columns in ``document`` to avoid name collisions."""
    return docs_df.select(row_key(), F.struct("*").alias("document"))


def exclude_rows(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti join documents to the materialized ``excluded_df`` by row key, preserving all columns."""
    return prefiltered_join(wrap_documents(docs_df), excluded_df, "row", "anti").select(
        "document.*"
    )


def prefiltered_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    salted: bool = False,
) -> DataFrame:
    """Join a large or wide DataFrame to a materialized lookup table that few of its rows match.

    Supports inner, left, semi and anti joins. The lookup table grows with the corpus, so only a
    bitmap of its keys is broadcast. Only rows that pass the bitmap filter are shuffled, and none are
    sorted. A saturated bitmap does not affect correctness.

    Set ``salted`` if the join key may be skewed. Rows that pass the filter are then materialized so
    that hot key detection does not recompute them.
    """
    probed_df = with_possible_match(df, lookup_df.select(join_key), "_possible")
    candidates_df = probed_df.filter("_possible")
    salt_cols = []
    if salted:
        candidates_df = stored(candidates_df)
        hot_keys = HotKeys(candidates_df, [join_key])
        candidates_df = hot_keys.scatter(candidates_df)
        lookup_df = hot_keys.replicate(lookup_df)
        salt_cols = hot_keys.salts
    joined_df = candidates_df.join(
        lookup_df.hint("shuffle_hash"), [join_key, *salt_cols], how
    )
    if how in ("left", "anti"):
        joined_df = joined_df.unionByName(
            probed_df.filter("NOT _possible"), allowMissingColumns=True
        )
    return joined_df.drop("_possible", *salt_cols)


def sample_for_training(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows from across the DataFrame for model training."""
    fraction = min(1.0, 1.5 * max_rows / max(df.count(), 1))
    return df.sample(fraction, seed=0).orderBy(F.xxhash64(*df.columns)).limit(max_rows)
