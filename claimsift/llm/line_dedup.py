"""Incrementally deduplicate lines shared by many documents, using only DataFrame functions.

An index stores the hash of every line seen so far in sorted runs. Each new batch is sort-merge
anti-joined against the runs. Unmatched hashes are written as a new run, and all other lines in the
batch are recorded as duplicates. When a level reaches ``fanout`` runs, they are compacted into one
run at the next level, so each batch is joined against a logarithmic number of runs. All runs use
the same bucketing, so the joins do not shuffle them.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.functions.literals import create_literal_df
from claimsift.llm.documents import (
    doc_id,
    prefiltered_join,
    row_key,
    text_or_empty,
    wrap_documents,
)
from claimsift.llm.storage import qualify_path, create_scratch_dir, stored
from claimsift.operators.joins import lookup_join
from claimsift.sources import files

_WHITE_SPACE = " \t\n\x0b\x0c\r"

# Each line key is identified by a 128-bit hash.
_HASH_COLUMNS = ["high", "low"]
_RUN_SCHEMA = "high long, low long, owner long"
_LINES_SCHEMA = "high long, low long, doc_id long, row long, line int"


class LineIndex:
    """A persistent index of the lines in all ingested batches, reusable across applications.

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys shorter than
    ``min_length`` code points are not indexed. A key's owner is the largest ``doc_id`` containing
    it in the first batch where it appears. ``min_length`` and ``buckets`` (default: the session's
    shuffle partition count) are fixed by the first batch.

    A batch is committed when its manifest is written, and is safe to retry if it fails earlier.
    Storage is append-only; only the directories listed in the latest manifest are needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        min_length: int = 40,
        fanout: int = 3,
        buckets: int | None = None,
    ):
        if fanout < 2:
            raise ValueError("A merge takes at least two runs.")
        self._spark = spark
        self._folder = qualify_path(spark, index_dir)
        self._fanout = fanout
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._state = {
            "min_length": min_length,
            "buckets": buckets,
            "levels": [[]],
            "repeats": {},
        }
        if manifest_paths := files.glob_paths(spark, f"{self._folder}/batch-*.json"):
            self._state = json.loads(files.read_text(spark, max(manifest_paths)))

    @property
    def runs_per_level(self) -> list[int]:
        """The number of runs at each level, starting with the single-batch level."""
        return [len(runs) for runs in self._state["levels"]]

    def add(self, docs: DataFrame, batch: str) -> None:
        """Index a batch of documents, skipping it if the batch name is already committed."""
        if batch not in self._state["repeats"]:
            self.add_lines(stored(self.lines_of(docs)), batch)

    def lines_of(self, docs: DataFrame) -> DataFrame:
        """Return the hash, document ID, row key and position of each line long enough to index."""
        lines = docs.select(doc_id(), row_key(), text_or_empty()).select(
            "doc_id", "row", F.posexplode(F.split("text", "\n")).alias("line", "key")
        )
        trimmed_lines = lines.withColumn("key", F.btrim("key", F.lit(_WHITE_SPACE)))
        eligible_lines = trimmed_lines.filter(
            F.length("key") >= self._state["min_length"]
        )
        # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
        lowercase_key = F.when(
            F.length("key") == F.octet_length("key"), F.lower("key")
        ).otherwise(
            F.translate(
                "key", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
            )
        )
        hashes = F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias(
            "low"
        )
        return eligible_lines.withColumn("key", lowercase_key).select(
            *hashes, "doc_id", "row", "line"
        )

    def add_lines(self, lines: DataFrame, batch: str) -> None:
        """Index a new batch from the materialized output of ``lines_of``."""
        levels = self._compacted(self._state["levels"])
        run = self._write_run(
            self.unseen(lines, [run for runs in levels for run in runs])
        )
        owners = self._read_run(run).toDF("run_high", "run_low", "owner")
        is_owned = F.expr("high = run_high AND low = run_low AND doc_id <=> owner")
        duplicates_dir = f"repeats/{uuid.uuid4().hex}"
        # The join key includes the document ID, so very common lines do not cause skew.
        lines.join(owners.hint("merge"), is_owned, "anti").write.parquet(
            f"{self._folder}/{duplicates_dir}"
        )
        levels[0].append(run)
        state = self._state | {
            "levels": levels,
            "repeats": self._state["repeats"] | {batch: duplicates_dir},
        }
        manifest_path = f"{self._folder}/batch-{len(state['repeats']):09d}.json"
        files.write_text(self._spark, manifest_path, json.dumps(state))
        self._state = state

    def unseen(self, lines: DataFrame, runs: list[str] | None = None) -> DataFrame:
        """Return the hashes in ``lines`` not found in any run, each with its largest ``doc_id``."""
        if runs is None:
            runs = [run for runs in self._state["levels"] for run in runs]
        keys = lines.groupBy(*_HASH_COLUMNS).agg(F.max("doc_id").alias("owner"))
        for run in runs:
            keys = keys.join(
                self._read_run(run).select(*_HASH_COLUMNS).hint("merge"),
                _HASH_COLUMNS,
                "anti",
            )
        return keys

    def clean(self, docs: DataFrame, min_documents: int = 5) -> DataFrame:
        """Remove lines whose key has appeared in at least ``min_documents`` documents, except from
        the owner. ``docs`` must be indexed. See ``drop_common_lines`` for the output schema.
        """
        paths = [f"{self._folder}/{name}" for name in self._state["repeats"].values()]
        reader = self._spark.read.schema(_LINES_SCHEMA)
        duplicates = (
            reader.parquet(*paths)
            if paths
            else create_literal_df(self._spark, [], _LINES_SCHEMA)
        )
        doc_counts = (
            duplicates.select(*_HASH_COLUMNS, "doc_id")
            .distinct()
            .groupBy(*_HASH_COLUMNS)
            .count()
        )
        common_keys = doc_counts.filter(F.col("count") + 1 >= min_documents).drop(
            "count"
        )
        lines_to_drop = lookup_join(duplicates, common_keys, _HASH_COLUMNS, "semi")
        dropped_by_row = lines_to_drop.groupBy("row").agg(
            F.collect_set("line").alias("dropped")
        )
        return _remove_marked_lines(
            prefiltered_join(
                wrap_documents(docs), stored(dropped_by_row), "row", "left"
            )
        )

    def _compacted(self, levels: list[list[str]]) -> list[list[str]]:
        """Compact each full level into one run at the next level, and return the new levels."""
        compacted, promoted = [], []
        for runs in levels:
            runs, promoted = runs + promoted, []
            if len(runs) >= self._fanout:
                merged_df = reduce(DataFrame.union, map(self._read_run, runs))
                runs, promoted = [], [self._write_run(merged_df)]
            compacted.append(runs)
        return compacted + [promoted] if promoted else compacted

    def _write_run(self, keys: DataFrame) -> str:
        run = f"runs/{uuid.uuid4().hex}"
        buckets = self._state["buckets"]
        writer = (
            keys.repartition(buckets, *_HASH_COLUMNS)
            .write.bucketBy(buckets, *_HASH_COLUMNS)
            .sortBy(*_HASH_COLUMNS)
        )
        with self._table_name() as name:
            writer.saveAsTable(name, format="parquet", path=f"{self._folder}/{run}")
        return run

    def _read_run(self, run: str) -> DataFrame:
        location = f"{self._folder}/{run}".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (high, low)"
                f" SORTED BY (high, low) INTO {self._state['buckets']} BUCKETS"
                f" LOCATION '{location}'"
            )
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only reads bucketing metadata from the catalog. The entry is needed only while the
        plan is built, and dropping it leaves the data files intact."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def drop_common_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Drop lines whose key appears in at least ``min_documents`` documents, except from the one
    with the largest ID. The input is loaded into a new index in ``batches`` descending ID ranges.

    Returns each row's ``document`` (a struct of all its columns, with the remaining lines as
    ``text``), ``n_lines`` (before dropping) and ``n_dropped``.

    Null or empty text counts as one empty line and is unchanged. Rows that share an ID count as one
    document, as do all rows with a null ID, which rank lowest. The owner keeps all its occurrences
    of a line. Empty input produces empty output.
    """
    index = LineIndex(
        docs.sparkSession, create_scratch_dir(docs.sparkSession, "lines"), min_length
    )
    lines = stored(index.lines_of(docs))
    quantiles = [step / batches for step in range(1, batches)]
    boundaries = (
        lines.agg(F.percentile_approx("doc_id", quantiles)).first()[0]
        if quantiles
        else None
    )
    for boundary in sorted(set(boundaries or []), reverse=True):
        index.add_lines(lines.filter(F.col("doc_id") > boundary), f"above {boundary}")
        lines = lines.filter((F.col("doc_id") <= boundary) | F.col("doc_id").isNull())
    index.add_lines(lines, "rest")
    return index.clean(docs, min_documents)


def _remove_marked_lines(marked_df: DataFrame) -> DataFrame:
    """Remove the lines at the positions listed in ``dropped`` from each wrapped document."""
    split_df = marked_df.withColumn(
        "lines", F.split(F.coalesce("document.text", F.lit("")), "\n")
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    text = F.when(F.col("dropped").isNull(), F.col("document.text")).otherwise(
        cleaned_text
    )
    return split_df.select(
        F.col("document").withField("text", text).alias("document"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
