"""Output tables for lines ingested from claim files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.schemas import INGESTED_LINE
from claimsift.sources import files
from claimsift.sources.batch_tables import SUCCESS_MARKER_OPTIONS, AppendTable
from claimsift.sources.tables import table_path

# Feeds with a dedicated raw table, and the catch-all table for the rest.
_FEEDS = ("inpatient", "outpatient")
_OTHER_FEEDS = "other_feeds"


class IngestedClaims:
    """Raw tables of accepted lines for curation to read, plus a table of rejected lines."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self._spark = spark
        self._staging = f"{output_dir}/staging/accepted_lines"
        self._raw_tables = {
            route: AppendTable(
                spark, table_path(output_dir, f"raw_{route}"), INGESTED_LINE
            )
            for route in (*_FEEDS, _OTHER_FEEDS)
        }
        self._rejected = AppendTable(
            spark,
            f"{output_dir}/rejected_lines",
            "file_id long, file_path string, line_no int, line string, reason string",
        )

    def store(self, batch_id: int, accepted: DataFrame, rejected: DataFrame) -> None:
        """Idempotently write the lines from a batch of files.

        Accepted lines for all feeds are staged in one pass, then moved into their raw tables.
        """
        staging_dir = f"{self._staging}/{batch_id}"
        if not files.exists(self._spark, f"{staging_dir}/_SUCCESS"):
            known_feed = F.when(F.col("feed").isin(*_FEEDS), F.col("feed"))
            routed = accepted.select(
                *INGESTED_LINE.names, known_feed.otherwise(_OTHER_FEEDS).alias("route")
            )
            routed.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy("route").parquet(
                staging_dir, mode="overwrite"
            )
        for route, table in self._raw_tables.items():
            table.adopt(batch_id, f"{staging_dir}/route={route}")
        self._rejected.append(batch_id, rejected)

    def accepted(self) -> DataFrame:
        """Return the accepted lines from all feeds."""
        return reduce(
            DataFrame.union, [table.read() for table in self._raw_tables.values()]
        )

    def rejected(self) -> DataFrame:
        """Return the rejected lines with their rejection reasons."""
        return self._rejected.read()
