"""Run this package's NumPy code in Spark tasks, on Arrow batches of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimsift.llm.storage import create_scratch_dir
from claimsift.sources import files

# The columns of an output batch, in schema order.
Columns = Sequence[pa.Array | np.ndarray | list]

CHUNK_BYTES = 2 << 20

# Per-worker cache reused across tasks. It is cleared when the worker runs a different step.
worker_cache: dict[str, object] = {}

_applications_with_library: set[str] = set()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the batches of each partition."""
    step, spark_schema, arrow_schema = _prepare_step(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _worker_memory_scope(step):
            for columns in func(batches):
                yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to all rows, in chunks of about ``chunk_bytes`` of ``text``."""
    return map_partitions(
        df, lambda batches: map(func, chunk_batches(batches, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    step, spark_schema, arrow_schema = _prepare_step(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        with _worker_memory_scope(step):
            return pa.Table.from_arrays(list(func(group)), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, spark_schema)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(sizes, chunk_bytes):
            yield batch[row_slice]


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_weight``; a heavier item gets its own."""
    prefix_sums = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


@contextmanager
def _worker_memory_scope(step: str) -> Iterator[None]:
    """Evict stale cache entries and release unused memory, as workers are reused across tasks."""
    if step not in worker_cache:
        worker_cache.clear()
        worker_cache[step] = None
        _release_unused_memory()
    yield
    _release_unused_memory()


def _release_unused_memory() -> None:
    # NumPy and the tokenizer allocate from the system memory pool.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _prepare_step(
    spark: SparkSession, schema: str
) -> tuple[str, StructType, pa.Schema]:
    """Distribute the library, then return a unique step ID and the Spark and Arrow schemas."""
    _distribute_library(spark)
    spark_schema = StructType.fromDDL(schema)
    return uuid.uuid4().hex, spark_schema, to_arrow_schema(spark_schema)


def _distribute_library(spark: SparkSession) -> None:
    """Make the library importable on executors, unless it was shipped with ``--py-files``."""
    app_id = spark.sparkContext.applicationId
    package_dir = Path(__file__).parents[1]
    if app_id in _applications_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    scratch_dir = create_scratch_dir(spark, "library")
    zip_path = f"{scratch_dir}/{scratch_dir.rpartition('/')[2]}.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _applications_with_library.add(app_id)
