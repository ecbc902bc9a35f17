"""Parquet tables with exactly-once writes, keyed by batch ID.

Each batch is a directory that is committed once it has a ``_SUCCESS`` marker. A partially written
batch is invisible to readers and is rewritten on retry; an already committed batch is skipped.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from claimsift.functions.keys import prepend_key_hash
from claimsift.functions.literals import create_literal_df
from claimsift.operators.joins import prefilter_by_bitmap
from claimsift.sources import files

_BATCH_COLUMN = "batch"
_SUCCESS_MARKER_PATTERN = re.compile(rf"{_BATCH_COLUMN}=(\d+)/_SUCCESS$")

# Both options are required for a write to produce its marker, so they override the session config.
SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}
_DATA_SKIPPING_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.bloom.filter.adaptive.enabled": "true",
}

COMPACTION_INTERVAL = 16

# Up to this many keys are pushed down as an IN list; larger sets use a range filter.
_MAX_IN_LIST_KEYS = 10_000


class AppendTable:
    """An append-only table. ``folders`` lists the partition columns within each batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        folders: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.folders = folders

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = files.glob_paths(
            self.spark, f"{self.path}/{_BATCH_COLUMN}=*/_SUCCESS"
        )
        return sorted(
            int(_SUCCESS_MARKER_PATTERN.search(marker)[1]) for marker in markers
        )

    def append(
        self, batch_id: int, rows: DataFrame, looked_up_by: str | None = None
    ) -> bool:
        """Write ``rows`` as this batch, or return False if the batch is already committed.

        ``looked_up_by`` names a column to optimise for data skipping: files are sorted by it and
        written in small row groups, each with a Bloom filter.
        """
        batch_dir = f"{self.path}/{_BATCH_COLUMN}={batch_id}"
        if files.exists(self.spark, f"{batch_dir}/_SUCCESS"):
            return False
        rows = rows.select(*self.schema.names)
        if self.folders:
            rows = rows.hint("rebalance", *self.folders)
        options = dict(SUCCESS_MARKER_OPTIONS)
        if looked_up_by:
            rows = rows.sortWithinPartitions(*self.folders, looked_up_by)
            options |= _DATA_SKIPPING_OPTIONS | {
                f"parquet.bloom.filter.enabled#{looked_up_by}": "true"
            }
        rows.write.options(**options).partitionBy(*self.folders).parquet(
            batch_dir, mode="overwrite"
        )
        return True

    def adopt(self, batch_id: int, staging_dir: str) -> None:
        """Move the Parquet files from ``staging_dir`` into this batch and commit it.

        If interrupted, retrying the call moves the remaining files.
        """
        batch_dir = f"{self.path}/{_BATCH_COLUMN}={batch_id}"
        if files.exists(self.spark, f"{batch_dir}/_SUCCESS"):
            return
        for path in files.glob_paths(self.spark, f"{staging_dir}/part-*"):
            files.move_file(self.spark, path, batch_dir)
        if files.exists(self.spark, batch_dir):
            files.write_text(self.spark, f"{batch_dir}/_SUCCESS", "")
        else:
            # Write an empty file so other readers can still infer the schema.
            self.append(batch_id, create_literal_df(self.spark, [], self.schema))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop(_BATCH_COLUMN)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, with the batch ID in a trailing ``batch`` column."""
        schema = StructType([*self.schema, StructField(_BATCH_COLUMN, LongType())])
        if not batch_ids:
            return create_literal_df(self.spark, [], schema)
        batch_dirs = [
            f"{self.path}/{_BATCH_COLUMN}={batch_id}" for batch_id in batch_ids
        ]
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*batch_dirs).select(*schema.names)


class BatchHistory:
    """Stream state stored per micro-batch, numbered from 0. ``added_in`` is each row's batch ID.

    Older batches are compacted (see ``get_compacted_batch_ids``), so a read opens only a few
    directories and needs no listing to find them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        folders: Sequence[str] = (),
        merge_every: int = COMPACTION_INTERVAL,
    ):
        self._table = AppendTable(spark, path, f"{schema}, added_in long", folders)
        self._merge_every = merge_every

    def add(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as this batch unless already committed, and return its stored rows."""
        ids_to_compact = sorted(
            set(self._live(batch_id - 1)) - set(self._live(batch_id))
        )
        rows = rows.withColumn("added_in", F.lit(batch_id)).select(
            *self._table.schema.names
        )
        self._table.append(
            batch_id,
            rows.union(self._table.read_batches(ids_to_compact).drop(_BATCH_COLUMN)),
        )
        stored = self._table.read_batches([batch_id]).drop(_BATCH_COLUMN)
        return stored.filter(F.col("added_in") == batch_id)

    def through(self, batch_id: int) -> DataFrame:
        """Return the rows of all batches up to and including ``batch_id``."""
        return self._table.read_batches(self._live(batch_id)).drop(_BATCH_COLUMN)

    def _live(self, batch_id: int) -> list[int]:
        return get_compacted_batch_ids(range(batch_id + 1), self._merge_every)


class KeyedTable:
    """A merge-on-read table with one row per key, updated by batch upserts.

    Each batch writes only its changed rows, and reads return the latest row per key. Older batches
    are compacted (see ``get_compacted_batch_ids``), which bounds the number of versions per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge_every: int = COMPACTION_INTERVAL,
    ):
        self.keys = list(keys)
        self._merge_every = merge_every
        self._changes = AppendTable(spark, path, schema)

    def next_batch_id(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self._changes.batches(), default=-1) + 1

    def upsert(self, batch_id: int, rows: DataFrame) -> bool:
        """Upsert ``rows`` (one per key), or return False if the batch is already committed."""
        committed_ids = self._changes.batches()
        if batch_id in committed_ids:
            return False
        if committed_ids and batch_id < committed_ids[-1]:
            raise ValueError(
                f"Batch numbers must rise, but {batch_id} follows {committed_ids[-1]}."
            )
        live_ids = get_compacted_batch_ids(
            [*committed_ids, batch_id], self._merge_every
        )
        if ids_to_compact := sorted(
            set(get_compacted_batch_ids(committed_ids, self._merge_every))
            - set(live_ids)
        ):
            incoming = rows.select(*self._changes.schema.names, F.lit(batch_id))
            rows = self._latest(
                self._changes.read_batches(ids_to_compact).union(incoming)
            )
        return self._changes.append(batch_id, rows, looked_up_by=self.keys[0])

    def read(self, where: Column | None = None) -> DataFrame:
        """Return the latest row per key.

        ``where`` is pushed down to the scan, so an update must never turn it from true to false.
        """
        rows = self._changes.read_batches(self._live())
        return self._latest(rows if where is None else rows.filter(where))

    def rows_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the latest rows matching ``lookup_keys``.

        ``lookup_keys`` must contain the first key column and may contain others. The first key's
        values are pushed down to the scan, and only candidate matches are shuffled.
        """
        live_ids = self._live()
        rows = self._changes.read_batches(live_ids)
        if live_ids:
            rows = prefilter_by_bitmap(
                rows.filter(_build_pushdown_filter(lookup_keys, self.keys[0])),
                lookup_keys,
            )
        return self._latest(
            rows.join(lookup_keys.distinct(), lookup_keys.columns, "semi")
        )

    def _live(self) -> list[int]:
        return get_compacted_batch_ids(self._changes.batches(), self._merge_every)

    def _latest(self, rows: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(prepend_key_hash(*self.keys)).orderBy(
            F.desc(_BATCH_COLUMN)
        )
        ranked = rows.withColumn("_age", F.row_number().over(newest_first))
        return ranked.filter("_age = 1").select(*self._changes.schema.names)


def get_compacted_batch_ids(batch_ids: Sequence[int], merge_every: int) -> list[int]:
    """Return the IDs of the batches that together cover all of ``batch_ids`` after compaction.

    With ``merge_every=16``, every 16th batch compacts the previous 15, every 256th the previous
    255, and so on. Rewrites per row and directories per read are logarithmic in the batch count.
    """
    live_ids, remaining, span = [], len(batch_ids), 1
    while remaining:
        while remaining % (span * merge_every) == 0:
            span *= merge_every
        live_ids.append(batch_ids[remaining - 1])
        remaining -= span
    return live_ids


def _build_pushdown_filter(lookup_keys: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown predicate matching every non-null ``key`` in ``lookup_keys``."""
    values = lookup_keys.select(key).dropna()
    hex_values = (
        values.distinct()
        .limit(_MAX_IN_LIST_KEYS + 1)
        .select(F.hex(F.col(key).cast("string")))
    )
    literals = [
        f"cast(X'{hex_value}' AS string)" for (hex_value,) in hex_values.collect()
    ]
    if len(literals) > _MAX_IN_LIST_KEYS:
        return F.col(key).between(*values.agg(F.min(key), F.max(key)).first())
    # Use a single SQL expression, since ``isin`` would make one JVM call per value.
    return F.expr(f"{key} IN ({', '.join(literals) or 'NULL'})")
