"""File utilities for any storage supported by Spark's Hadoop client."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = resolve_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file; raise if it already exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    folder, _, name = path.rpartition("/")
    _, temp_path = resolve_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        file_system.delete(temp_path, False)
        raise FileExistsError(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 text file; raise if it already exists."""
    write_bytes(spark, path, text.encode("utf-8"))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return stream.readAllBytes().decode("utf-8")
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of a possibly compressed text file, or None if the file is empty."""
    file_system, hadoop_path = resolve_path(spark, path)
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop
    codec = hadoop.io.compress.CompressionCodecFactory(file_system.getConf()).getCodec(
        hadoop_path
    )
    stream = file_system.open(hadoop_path)
    try:
        reader = java.io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"
        )
        return java.io.BufferedReader(reader).readLine()
    finally:
        stream.close()


def parquet_schema(spark: SparkSession, path: str) -> str:
    """Return the schema from a Parquet file's footer as a string for comparison."""
    file_system, hadoop_path = resolve_path(spark, path)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(file_system.getConf(), hadoop_path)
    return footer.getFileMetaData().getSchema().toString()


def move_file(spark: SparkSession, path: str, folder: str) -> None:
    """Move a file into ``folder``, creating the directory if needed."""
    file_system, hadoop_path = resolve_path(spark, path)
    make_dirs(spark, folder)
    if not file_system.rename(
        hadoop_path, resolve_path(spark, f"{folder}/{hadoop_path.getName()}")[1]
    ):
        raise OSError(f"{path} could not be moved to {folder}.")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
