"""Date expressions that are independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SECONDS_PER_DAY = 86_400


def parse_strict_date(col_name: str) -> Column:
    """Parse a string column as a date, returning null unless it is a valid yyyy-MM-dd date."""
    return F.expr(
        f"CASE WHEN `{col_name}` RLIKE r'{_ISO_DATE}' THEN try_cast(`{col_name}` AS date) END"
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def window_start(date: Column | str, window_days: int) -> Column:
    """Return the start of the tumbling window containing ``date``.

    Windows are aligned to 1970-01-01, including for earlier dates.
    """
    return F.date_sub(date, F.pmod(F.unix_date(date), F.lit(window_days)))


def month_number(date: Column | str) -> Column:
    """Return a calendar month index; subtracting two gives the number of months between them."""
    return F.year(date) * 12 + F.month(date)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.unix_seconds(F.timestamp_micros(micros))
