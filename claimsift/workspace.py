"""Scratch directories on shared storage, DataFrame materialization and size estimation."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from claimsift.sources import files

_active_scope: ContextVar[ExitStack | None] = ContextVar("intermediates", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary one that ends with it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    file_system, hadoop_path = files.resolve_path(
        spark, f"file:{tempfile.mkdtemp(prefix='claimsift-')}"
    )
    file_system.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(hadoop_path.toString())
    return sc.getCheckpointDir()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root."""
    return f"{get_checkpoint_root(spark)}/claimsift/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to Parquet on shared storage and return a DataFrame that reads it back.

    The copy survives executor loss, truncates the lineage and gives the planner an accurate size.
    Filters on ``partition_cols`` benefit from partition pruning.
    """
    spark = df.sparkSession
    temp_dir = create_temp_dir(spark)
    df.write.mode("append").partitionBy(*partition_cols).parquet(temp_dir)
    return spark.read.schema(df.schema).parquet(temp_dir)


def create_temp_dir(spark: SparkSession) -> str:
    """Create a shared directory, deleted when the ``intermediates`` block or application exits."""
    temp_dir = new_scratch_path(spark, "intermediate")
    file_system, hadoop_path = files.resolve_path(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    if scope := _active_scope.get():
        scope.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def intermediates() -> Iterator[None]:
    """Delete data materialized inside the block when it exits. Intended for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the planner sizes ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``.

    Runs no job. The estimate starts from file sizes and gives no credit for filters or grouping,
    so derived rows tend to look larger than they are until they are materialized.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= threshold
