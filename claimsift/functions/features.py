"""Column expressions for claim, patient and provider features."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsift.schemas import CONDITION_PREFIX, INPATIENT

_DAYS_PER_YEAR = 365.25


def count_true(conditions: Iterable[str]) -> Column:
    """Count the SQL ``conditions`` that are true for each row, treating null as false."""
    return F.expr(
        " + ".join(f"if({condition}, 1, 0)" for condition in conditions) or "0"
    )


def chronic_condition_count(columns: Iterable[str]) -> Column:
    """Count the chronic-condition columns that equal 1."""
    return count_true(
        f"`{name}` = 1" for name in columns if name.startswith(CONDITION_PREFIX)
    )


def age_in_years(birth_date: Column | str, as_of_date: Column | str) -> Column:
    """Return the age in whole years on ``as_of_date``."""
    return F.floor(F.datediff(as_of_date, birth_date) / _DAYS_PER_YEAR).cast("int")


def length_of_stay() -> Column:
    """Return the days from admission to discharge for inpatient claims, and 0 otherwise."""
    stay_days = F.datediff("dischargedt", "admissiondt")
    return F.when(F.col("claim_type") == INPATIENT, stay_days).otherwise(0)


def case_by_claim_type(
    values_by_type: Mapping[str, Column | float], default: bool | float
) -> Column:
    """Return the value for each row's claim type, or ``default`` if it is missing or null."""
    cases = [
        F.when(F.col("claim_type") == claim_type, value)
        for claim_type, value in values_by_type.items()
    ]
    return F.coalesce(*cases, F.lit(default))


def fraud_label(raw_label: Column | str) -> Column:
    """Encode "yes" as 1, ignoring case and surrounding spaces, and anything else as 0."""
    return F.when(F.upper(F.trim(raw_label)) == "YES", 1).otherwise(0)


def to_model_input(col_name: str) -> Column:
    """Cast a feature column to double and replace nulls with 0."""
    return F.expr(f"coalesce(double(`{col_name}`), 0)")
