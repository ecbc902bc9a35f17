"""Read the input tables using their declared schemas.

A ``data_dir`` holds each table as a ``<name>.parquet`` file or directory. The four raw tables may
instead be ``<name>.csv`` with a header row. Pass ``catalog:<database>`` instead of a directory to
read the tables from the session's catalog.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    IntegerType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from claimsift.functions.literals import create_literal_df
from claimsift.schemas import CONDITION_PREFIX, LEGACY_COLUMN_NAMES, TABLES
from claimsift.sources import files

CATALOG_PREFIX = "catalog:"
CLAIM_FEEDS = ("raw_inpatient", "raw_outpatient")
RAW_TABLES = (*CLAIM_FEEDS, "raw_beneficiary", "raw_labels")

# These columns and all chronic condition columns are filled with nulls when missing.
_OPTIONAL_COLUMNS = {"clm_pass_bhnd_code_1", "feature_order", "gender", "received_at"}

# By default a stream skips files a week older than the newest, which would drop late loads.
_FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
_LISTING_TASKS_PER_CORE = 4
# Spark's default 4 MB file open cost limits each task to 32 files, however small they are.
_WHOLE_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}
_MAX_CONCURRENT_HEADER_READS = 16
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


class SchemaMismatchError(ValueError):
    """Raised when a table's columns cannot be matched to its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path for a table."""
    return f"{data_dir}/{name}.parquet"


def normalize_column_names(names: Sequence[str]) -> list[str]:
    """Lowercase and trim column names, and map legacy names to current ones."""
    cleaned = [name.strip().lower() for name in names]
    normalized = [LEGACY_COLUMN_NAMES.get(name, name) for name in cleaned]
    if duplicates := [name for name, count in Counter(normalized).items() if count > 1]:
        raise SchemaMismatchError(f"Several columns are named {', '.join(duplicates)}.")
    return normalized


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Rename, reorder and cast columns to match ``schema``; values that fail to cast become null.

    Undeclared columns are dropped, except for additional chronic condition columns.
    """
    names = normalize_column_names(rows.columns)
    source_types = {name: field.dataType for name, field in zip(names, rows.schema)}
    condition_types = {
        name: IntegerType() for name in names if name.startswith(CONDITION_PREFIX)
    }
    select_exprs = []
    for name, dtype in (
        {field.name: field.dataType for field in schema} | condition_types
    ).items():
        if source_types.get(name) == dtype:
            select_exprs.append(f"`{name}`")
        elif name in source_types:
            select_exprs.append(
                f"try_cast(`{name}` AS {dtype.simpleString()}) AS `{name}`"
            )
        elif name in _OPTIONAL_COLUMNS or name.startswith(CONDITION_PREFIX):
            select_exprs.append(f"cast(NULL AS {dtype.simpleString()}) AS `{name}`")
        else:
            raise SchemaMismatchError(
                f"Column {name} is missing from {', '.join(rows.columns)}."
            )
    return rows.toDF(*names).selectExpr(*select_exprs)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    schema = TABLES[name]
    path = table_path(data_dir, name)
    if path.startswith(CATALOG_PREFIX):
        return conform_to_schema(
            spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}"), schema
        )
    if name not in RAW_TABLES:
        return spark.read.schema(schema).parquet(path)
    path = _raw_path(spark, data_dir, name)
    if path.endswith(".csv"):
        return read_files(spark, data_dir, name, get_input_files(spark.read.text(path)))
    merged = _read_parquet_utc(spark, [path], mergeSchema=True)
    try:
        return conform_to_schema(merged, schema)
    except SchemaMismatchError:
        # Files that name the same column differently conflict only when their schemas are merged.
        return read_files(spark, data_dir, name, get_input_files(merged))


def read_files(
    spark: SparkSession,
    data_dir: str,
    name: str,
    paths: Sequence[str],
    stamped: bool = False,
) -> DataFrame:
    """Read the given files of a raw table, using each file's own column names.

    If ``stamped`` is set, a null ``received_at`` is filled with the file's modification time.
    """
    is_csv = _raw_path(spark, data_dir, name).endswith(".csv")
    schema = TABLES[name]
    read_header = files.first_line if is_csv else files.parquet_schema
    read = (
        partial(spark.read.csv, header=True, escape='"')
        if is_csv
        else partial(_read_parquet_utc, spark)
    )
    paths_by_header, dfs = defaultdict(list), []
    with ThreadPoolExecutor(_MAX_CONCURRENT_HEADER_READS) as pool:
        for path, header in zip(paths, pool.map(partial(read_header, spark), paths)):
            if header is not None:
                paths_by_header[header].append(_GLOB_CHARACTER.sub(r"\\\g<0>", path))
    for path_group in paths_by_header.values():
        rows = conform_to_schema(read(path_group), schema)
        if stamped:
            modified_at = F.col("_metadata.file_modification_time")
            rows = rows.withColumn(
                "received_at", F.coalesce("received_at", modified_at)
            )
        dfs.append(rows)
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, dfs) if dfs else create_literal_df(spark, [], schema)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream a table's Parquet files as they arrive. Files must use the declared column names."""
    reader = _stream_reader(spark).schema(TABLES[name]).options(**options)
    return _bind_to_session(spark, reader.parquet(table_path(data_dir, name)))


def stream_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the ``path``, ``modificationTime``, ``length`` and ``content`` of each new file."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = _stream_reader(spark, **_WHOLE_FILE_SETTINGS)
    return _bind_to_session(spark, reader.load(folder, "binaryFile", schema, **options))


def stream_raw_files(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Stream the ``table`` and ``path`` of each new Parquet or CSV file in a raw table."""
    file_stream = stream_files(spark, _raw_path(spark, data_dir, name), **options)
    return file_stream.select(F.lit(name).alias("table"), "path")


def get_input_files(rows: DataFrame) -> list[str]:
    """Return the paths of the files that ``rows`` is read from."""
    return [re.sub("^file:/+", "file:/", unquote(uri)) for uri in rows.inputFiles()]


def overwrite_table(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite a Parquet table with ``rows`` and read it back."""
    rows.write.parquet(table_path(output_dir, name), mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(
        table_path(output_dir, name)
    )


def _stream_reader(spark: SparkSession, **defaults: str) -> DataStreamReader:
    """Build a reader that lists a batch's files with a few tasks per core instead of one per file.

    A file source reads config from the session that created it for as long as it runs, so it gets
    a dedicated session with the settings of ``spark``, falling back to ``defaults``.
    """
    num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)
    }
    session = spark.newSession()
    settings = listing_settings | defaults | spark.conf.getAll
    for name, value in settings.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session.readStream.options(**_FILE_STREAM_OPTIONS)


def _bind_to_session(spark: SparkSession, stream: DataFrame) -> DataFrame:
    """Bind a stream to ``spark`` so that session lists its query and notifies its listeners."""
    dataset = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    plan = stream._jdf.queryExecution().analyzed()
    return DataFrame(dataset.ofRows(spark._jsparkSession, plan), spark)


def _raw_path(spark: SparkSession, data_dir: str, name: str) -> str:
    parquet = table_path(data_dir, name)
    csv = f"{data_dir}/{name}.csv"
    return (
        csv
        if not files.exists(spark, parquet) and files.exists(spark, csv)
        else parquet
    )


def _read_parquet_utc(
    spark: SparkSession, paths: Sequence[str], **options: bool
) -> DataFrame:
    """Read Parquet with its original column names, treating timezone-naive timestamps as UTC."""
    fields = [
        (
            StructField(field.name, TimestampType())
            if field.dataType == TimestampNTZType()
            else field
        )
        for field in spark.read.parquet(*paths, **options).schema
    ]
    return spark.read.schema(StructType(fields)).parquet(*paths)
