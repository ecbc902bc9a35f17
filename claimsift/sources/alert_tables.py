"""The stage table, the production alerts table and the report view in Spark's catalog."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimsift import schemas
from claimsift.sources import files
from claimsift.sources.tables import table_path

STAGE_TABLE = "fraud_alerts_stage"
ALERTS_TABLE = "fraud_alerts"
REPORT_VIEW = "fraud_summary_report"

_REPORT_QUERY = """
SELECT *, rank() OVER (ORDER BY flagged_count DESC) AS report_rank
FROM (
    SELECT flag_type,
           count(*) AS flagged_count,
           round(avg(fraud_score), 3) AS avg_fraud_score,
           round(avg(inscclaimamtreimbursed), 2) AS avg_claim_amt,
           count(DISTINCT provider) AS unique_providers,
           count_if(is_fraud = 1) AS confirmed_fraud_count
    FROM {alerts}
    GROUP BY flag_type
)
ORDER BY report_rank, flag_type
"""


class AlertTables:
    """External tables over a data lake directory, created on first use if they do not exist.

    Each lake has its own database, so one session can work with several lakes.
    """

    def __init__(self, spark: SparkSession, lake_dir: str):
        self.spark = spark
        file_system, hadoop_path = files.resolve_path(spark, lake_dir)
        self.lake_dir = file_system.makeQualified(hadoop_path).toString()
        self.database = (
            "claimsift_" + hashlib.sha256(self.lake_dir.encode()).hexdigest()[:12]
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_to_sql_literal(self.lake_dir)}"
        )

    def stage(self) -> DataFrame:
        """Read the stage table."""
        return self._read(self._table(STAGE_TABLE, schemas.STAGE))

    def alerts(self) -> DataFrame:
        """Read the production alerts table."""
        return self._read(self._table(ALERTS_TABLE, schemas.ALERTS))

    def report(self) -> DataFrame:
        """Create and return the view that aggregates alerts per rule, highest count first."""
        alerts = self._table(ALERTS_TABLE, schemas.ALERTS)
        view = f"{self.database}.{REPORT_VIEW}"
        self.spark.catalog.refreshTable(alerts)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {_REPORT_QUERY.format(alerts=alerts)}"
        )
        return self.spark.table(view)

    def append_to_stage(self, rows: DataFrame) -> None:
        """Append by column name; a missing ``loaded_at`` column defaults to the current time."""
        self._insert(self._table(STAGE_TABLE, schemas.STAGE), rows)

    def append_to_alerts(self, rows: DataFrame) -> None:
        """Append by column name to the alerts table, which must not be a streaming sink."""
        self._refuse_mixed_writers(marker="_spark_metadata")
        self._insert(self._table(ALERTS_TABLE, schemas.ALERTS), rows)

    def alerts_sink(self) -> str:
        """Return the streaming sink path for the alerts table."""
        self._refuse_mixed_writers(marker="_SUCCESS")
        self._table(ALERTS_TABLE, schemas.ALERTS)
        return table_path(self.lake_dir, ALERTS_TABLE)

    def _refuse_mixed_writers(self, marker: str) -> None:
        # Readers of a streaming file sink see only the files listed in its metadata log.
        if files.exists(
            self.spark, f"{table_path(self.lake_dir, ALERTS_TABLE)}/{marker}"
        ):
            raise RuntimeError(
                "An alerts table is fed by the stream or by inserts, never by both."
            )

    def _table(self, name: str, schema: StructType) -> str:
        """Create the table if needed and return its qualified name.

        The last column defaults to the current timestamp.
        """
        path = table_path(self.lake_dir, name)
        columns = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in schema
        )
        files.make_dirs(self.spark, path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.database}.{name} "
            f"({columns} DEFAULT current_timestamp()) USING parquet LOCATION {_to_sql_literal(path)}"
        )
        return f"{self.database}.{name}"

    def _read(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)

    def _insert(self, table: str, rows: DataFrame) -> None:
        self.spark.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {{rows}}", rows=rows)


def _to_sql_literal(value: str) -> str:
    """Quote and escape ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
