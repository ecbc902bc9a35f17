"""Data quality audits: column profiles, join keys, layer totals, arrival lags and stage loads."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from claimsift.functions.dates import (
    month_number,
    parse_strict_date,
    to_utc_date,
    whole_seconds_between,
)
from claimsift.functions.literals import create_literal_df
from claimsift.functions.numbers import zero_if_null, total
from claimsift.operators.alerts import is_loadable
from claimsift.operators.curation import CLAIM_DATES
from claimsift.operators.flagging import FLAG_KEY
from claimsift.operators.joins import lookup_join
from claimsift.schemas import AMOUNT

_DATE_COLUMNS = (*CLAIM_DATES, "dob", "dod")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, exact distinct values and unparseable dates per column of ``tables``.

    All metrics are derived from value frequencies computed in a single scan.
    """
    group_cols = ["table_name", "column_name"]
    unpivoted_dfs = [
        df.select(
            F.lit(name).alias("table_name"),
            F.inline(F.array(*map(_to_typed_value, df.schema))),
        )
        for name, df in tables.items()
    ]
    value_counts = (
        _union_by_name(unpivoted_dfs)
        .groupBy(*group_cols, "text", "whole", "fraction")
        .count()
    )
    declared_columns = create_literal_df(
        value_counts.sparkSession,
        [(name, col_name) for name, df in tables.items() for col_name in df.columns],
        "table_name string, column_name string",
    )
    has_value = (
        F.col("text").isNotNull()
        | F.col("whole").isNotNull()
        | F.col("fraction").isNotNull()
    )
    is_date_column = F.col("column_name").isin(*_DATE_COLUMNS)
    is_invalid_date = is_date_column & has_value & parse_strict_date("text").isNull()
    return (
        _union_by_name([value_counts, declared_columns])
        .groupBy(*group_cols)
        .agg(
            total("count").alias("row_count"),
            total(F.when(~has_value, F.col("count"))).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.when(
                is_date_column, total(F.when(is_invalid_date, F.col("count")))
            ).alias("bad_dates"),
        )
    )


def find_join_key_issues(
    claims: DataFrame, lookup: DataFrame, key: str, lookup_name: str
) -> DataFrame:
    """Find ``key`` values in ``claims`` that match zero or multiple rows in ``lookup``."""
    claim_counts = (
        claims.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("claim_rows"))
    )
    payload = lookup.drop("received_at")
    variant_counts = payload.groupBy(*payload.columns).count()
    lookup_counts = variant_counts.groupBy(key).agg(
        F.sum("count").alias("rows"), F.count("*").alias("variants")
    )
    match_count = zero_if_null("rows")
    issue_type = (
        F.when(match_count == 0, "MISSING")
        .when(F.col("variants") > 1, "CONFLICTING")
        .otherwise("REPEATED")
    )
    return (
        claim_counts.join(lookup_counts, key, "left")
        .filter(match_count != 1)
        .select(
            F.lit(lookup_name).alias("lookup_table"),
            F.col(key).alias("key_value"),
            issue_type.alias("problem"),
            match_count.alias("lookup_rows"),
            "claim_rows",
            (F.col("claim_rows") * F.greatest(match_count - 1, F.lit(0))).alias(
                "extra_rows"
            ),
        )
    )


def find_repairable_keys(
    claims: DataFrame, lookup: DataFrame, key: str, lookup_name: str
) -> DataFrame:
    """Find ``key`` values in ``claims`` that match ``lookup`` only after normalisation.

    Normalisation ignores case and surrounding whitespace. Ambiguous matches get no suggestion.
    """
    normalized_key = F.upper(F.regexp_replace(key, r"^\s+|\s+\z", "")).alias("tidied")
    lookup_keys = (
        lookup.filter(F.col(key).isNotNull())
        .groupBy(normalized_key)
        .agg(
            F.min(key).alias("suggested_value"),
            (F.min(key) == F.max(key)).alias("is_sole"),
        )
    )
    claim_counts = claims.groupBy(key).agg(
        F.count("*").alias("claim_rows"), normalized_key
    )
    matched = lookup_join(claim_counts, lookup_keys.filter("is_sole"), ["tidied"])
    return matched.filter(F.col(key) != F.col("suggested_value")).select(
        F.lit(lookup_name).alias("lookup_table"),
        F.col(key).alias("key_value"),
        "suggested_value",
        "claim_rows",
    )


def compute_layer_totals(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, distinct claims and total amount per layer, or zeros if it is empty."""
    totals = [
        df.agg(
            F.lit(name).alias("layer"),
            F.count("*").alias("row_count"),
            F.count_distinct("claimid").alias("distinct_claims"),
            total(AMOUNT).alias("total_amount"),
        )
        for name, df in layers.items()
    ]
    return _union_by_name(totals)


def compute_arrival_lags(claims: DataFrame) -> DataFrame:
    """Compute each service month's volume and cumulative completeness by arrival lag in months."""
    service_month = F.trunc("claimstartdt", "month").alias("service_month")
    lag_months = (
        month_number(to_utc_date("received_at")) - month_number("claimstartdt")
    ).alias("lag_months")
    lag_totals = claims.groupBy("claim_type", service_month, lag_months).agg(
        F.count("*").alias("claim_rows"), F.sum(AMOUNT).alias("total_amount")
    )
    window = Window.partitionBy("claim_type", "service_month")
    completeness = F.sum("claim_rows").over(window.orderBy("lag_months")) / F.sum(
        "claim_rows"
    ).over(window)
    return lag_totals.filter(F.col("service_month").isNotNull()).withColumn(
        "complete_share", completeness
    )


def summarize_stage_loads(stage: DataFrame) -> DataFrame:
    """Count invalid, new and duplicate staged rows per load date, with the maximum load delay."""
    loads = stage.withColumn("load_date", to_utc_date("loaded_at"))
    daily_stats = loads.groupBy("load_date").agg(
        F.count("*").alias("stage_rows"),
        F.count_if(is_loadable()).alias("valid_rows"),
        F.max(whole_seconds_between("flagged_at", "loaded_at")).alias(
            "max_delay_seconds"
        ),
    )
    valid_loads = loads.filter(is_loadable())
    first_loads = valid_loads.groupBy(*FLAG_KEY).agg(
        F.min("load_date").alias("load_date")
    )
    new_count = zero_if_null("count")
    return daily_stats.join(
        first_loads.groupBy("load_date").count(), "load_date", "left"
    ).select(
        "load_date",
        "stage_rows",
        (F.col("stage_rows") - F.col("valid_rows")).alias("invalid_rows"),
        new_count.alias("new_alerts"),
        (F.col("valid_rows") - new_count).alias("repeated_rows"),
        "max_delay_seconds",
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _to_typed_value(field: StructField) -> Column:
    """Wrap a column in a struct with one field per type, so numbers are not compared as strings."""
    type_name = field.dataType.typeName()
    value_expr = (
        f"unix_micros(`{field.name}`)"
        if type_name == "timestamp"
        else f"`{field.name}`"
    )
    slot_types = {"text": "string", "whole": "bigint", "fraction": "double"}
    target_slot = {"string": "text", "double": "fraction"}.get(type_name, "whole")
    exprs = [
        f"{dtype}({value_expr if slot == target_slot else 'NULL'}) AS {slot}"
        for slot, dtype in slot_types.items()
    ]
    return F.struct(F.lit(field.name).alias("column_name"), *map(F.expr, exprs))
