"""Storage helpers for intermediate tables and for files that tasks read and write directly.

Each task attempt writes to a unique file name and returns that name as a row. Readers open only the
files listed in those rows, so orphaned output from failed or retried tasks is never read.
"""

import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from claimsift.session import default_settings
from claimsift.sources import files
from claimsift.workspace import materialize, new_scratch_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` on shared storage and clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a directory on shared storage that is deleted when the application exits."""
    scratch_dir = new_scratch_path(spark, label)
    file_system, hadoop_path = files.resolve_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return qualify_path(spark, scratch_dir)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its scheme, so that Python workers and Spark resolve it identically."""
    file_system, hadoop_path = files.resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def attempt_file_name(part_number: int, suffix: str) -> str:
    """Return a file name for ``part_number`` that is unique to this task attempt."""
    return f"{part_number:06d}-{uuid.uuid4().hex}{suffix}"


def mounted_path(path: str) -> str | None:
    """Return ``path`` as a local file system path, or None if it is in a remote store."""
    scheme = urlsplit(path).scheme
    if scheme == "file":
        return "/" + path.removeprefix("file:").lstrip("/")
    return None if scheme else path


def open_for_reading(path: str) -> pa.NativeFile:
    """Open a file for random-access reads, which use range requests on remote stores."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def open_for_writing(path: str) -> pa.NativeFile:
    """Open a new file for writing. The parent directory must already exist."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_output_stream(
        fs_path, compression=None, buffer_size=1 << 20
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if local_path := mounted_path(path):
        return fs.LocalFileSystem(), local_path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
