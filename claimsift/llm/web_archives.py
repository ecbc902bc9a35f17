"""Read and write web pages as WARC records in ZIP packages that follow the WACZ layout.

A package holds WARC files under ``archive/`` and their CDXJ indexes under ``indexes/``. The WARC
files are stored, not deflated, so each record is a contiguous byte range. Reading takes two
steps and needs no extraction: ``read_index`` returns each record's range, and ``read_records``
fetches the ranges that remain after any filter or join.
"""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from posixpath import basename

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.llm import storage, warc, zip_directory
from claimsift.llm.documents import prefiltered_join
from claimsift.llm.tasks import Columns, map_partitions, slice_by_weight
from claimsift.llm.zip_directory import BadArchive
from claimsift.operators.joins import lookup_join
from claimsift.sources import files

_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_INDEX_SCHEMA = (
    "package string, url string, mime string, digest string, offset long, length long"
)

# Each package's index is sorted in memory, so cap the record count as well as the byte size.
_MAX_RECORDS_PER_PACKAGE = 250_000
_ENTRIES_PER_BATCH = 10_000

# Records that start in the same byte range of this size are read by the same task.
_READ_RANGE_BYTES = 2 << 20


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    package_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to new packages.

    Payloads of at least ``min_revisit_bytes`` are deduplicated across packages: the lowest
    ``page_id`` is written as a response and its duplicates as revisits. The ``manifest`` table,
    written last, lists the packages.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and whitespace and
    control characters in urls are percent-encoded. Null page ids rank last. Duplicate rows produce
    identical records. Empty input produces no packages.
    """
    spark = pages.sparkSession
    folder = storage.qualify_path(spark, folder)
    files.make_dirs(spark, folder)
    date = (captured_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = (
            _build_record(page, date) for batch in batches for page in batch.to_pylist()
        )
        for first_record in records:
            filename = storage.attempt_file_name(
                TaskContext.get().partitionId(), ".wacz"
            )
            _write_package(
                f"{folder}/{filename}", chain([first_record], records), package_bytes
            )
            yield ([filename],)

    annotated = _with_revisit_targets(captures, min_revisit_bytes)
    map_partitions(annotated, write_partition, "name string").write.parquet(
        f"{folder}/manifest"
    )


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``package`` paths from the folder's manifest, falling back to a recursive listing."""
    folder = storage.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/manifest"):
        manifest = spark.read.schema("name string").parquet(f"{folder}/manifest")
        return manifest.select(F.concat(F.lit(f"{folder}/"), "name").alias("package"))
    package_files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return package_files.select(F.col("path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record: ``package``, ``url``, ``mime``, ``digest``, and its
    ``offset`` and ``length`` in the package.

    Fails with ``BadArchive`` if a package is corrupt, has no index or has deflated WARC files.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        paths = (
            path
            for batch in batches
            for path in batch["package"].drop_null().to_pylist()
        )
        entries = chain.from_iterable(map(_read_index_entries, paths))
        while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield list(zip(*rows))

    return map_partitions(
        packages.select("package").repartition(_num_read_partitions(packages)),
        read_partition,
        _INDEX_SCHEMA,
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``read_index`` rows, with the columns of ``warc.Record``.

    Large packages are split across tasks. Revisits have a null payload.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_by_weight(batch["length"].to_numpy(), _READ_RANGE_BYTES):
                for path, entries in groupby(
                    batch[chunk].to_pylist(), itemgetter("package")
                ):
                    yield list(zip(*_fetch_records(path, list(entries))))

    ranges = index.select("package", "offset", "length")
    partitioned = ranges.repartition(
        _num_read_partitions(index),
        "package",
        F.expr(f"offset div {_READ_RANGE_BYTES}"),
    )
    return map_partitions(
        partitioned.sortWithinPartitions("package", "offset"),
        read_partition,
        warc.RECORD_SCHEMA,
    )


def resolve_revisits(
    records: DataFrame, content_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join each revisit to its response to get ``content_cols`` and the page id as ``refers_to``.

    To avoid shuffling payloads, derive the required columns first and pass those as
    ``content_cols``. Revisits with no matching response in ``records`` get nulls.
    """
    records = storage.stored(records)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit)
    non_revisits = records.filter(~is_revisit)
    target_ids = storage.stored(revisits.select("refers_to_record").distinct())
    responses = non_revisits.select("record_id", "page_id", *content_cols)
    responses = responses.toDF("refers_to_record", "refers_to", *content_cols)
    targets = prefiltered_join(responses, target_ids, "refers_to_record", "semi")
    join_keys = ["refers_to_record"]
    resolved = lookup_join(
        revisits.drop(*content_cols),
        targets.dropDuplicates(join_keys),
        join_keys,
        "left",
    )
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _with_revisit_targets(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column with the page id that a capture revisits, or null for a response.

    Duplicates are detected using only ids and digests, then joined back per page, so a heavily
    duplicated payload does not cause partition skew.
    """
    candidates = captures.filter(F.length("payload") >= min_revisit_bytes)
    digests = storage.stored(candidates.select("page_id", "digest"))
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    duplicates = prefiltered_join(
        digests, storage.stored(groups.filter("copies > 1")), "digest", salted=True
    )
    join_key = F.concat_ws(":", "digest", "page_id").alias("capture")
    revisits = (
        duplicates.filter("NOT page_id <=> original")
        .select(join_key, "original")
        .distinct()
    )
    annotated = prefiltered_join(
        captures.select("*", join_key), storage.stored(revisits), "capture", "left"
    )
    return annotated.drop("capture")


def _num_read_partitions(df: DataFrame) -> int:
    """Return a fixed partition count, since the rows are tiny but each triggers significant I/O."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _build_record(page: dict, date: str) -> tuple[warc.Record, str]:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, page['digest'] + str(page_id)).urn}>"

    is_revisit = page["original"] is not None
    record = warc.Record(
        make_record_id(page["page_id"]),
        "revisit" if is_revisit else "response",
        page["page_id"],
        page["url"],
        date,
        make_record_id(page["original"]) if is_revisit else None,
        page["payload"],
    )
    return record, page["digest"]


def _write_package(
    path: str, records: Iterator[tuple[warc.Record, str]], target_bytes: int
) -> None:
    """Write records until the package reaches its size or record limit, or the input ends."""
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    with storage.open_for_writing(path) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(_WARC_MEMBER, "w", force_zip64=True) as member:
            for record, digest in records:
                data = warc.format_record(record, digest)
                location = basename(_WARC_MEMBER), size, len(data)
                index_lines.append(warc.format_index_line(record, digest, *location))
                checksum.update(data)
                size += member.write(data)
                if size >= target_bytes or len(index_lines) == _MAX_RECORDS_PER_PACKAGE:
                    break
        index = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX_MEMBER, index, zipfile.ZIP_DEFLATED, 1)
        contents = [
            (_WARC_MEMBER, size, checksum),
            (_INDEX_MEMBER, len(index), hashlib.sha256(index)),
        ]
        resources = [
            {
                "name": basename(name),
                "path": name,
                "bytes": num_bytes,
                "hash": f"sha256:{sha.hexdigest()}",
            }
            for name, num_bytes, sha in contents
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))


def _read_index_entries(path: str) -> Iterator[tuple]:
    with storage.open_for_reading(path) as file:
        members = zip_directory.read_directory(file)
        archives = {
            basename(member.name): (member, zip_directory.data_offset(file, member))
            for member in members
            if member.name.endswith((".warc", ".warc.gz"))
            and member.method == zip_directory.STORED
        }
        indexes = [
            member for member in members if member.name.endswith(_INDEX_SUFFIXES)
        ]
        if not indexes:
            raise BadArchive(f"{path} has no index.")
        for index in indexes:
            chunks = zip_directory.read_member(file, index)
            if index.name.endswith(".gz"):
                chunks = warc.gunzip(chunks)
            for entry in warc.parse_index(chunks):
                name, offset, length = (
                    entry["filename"],
                    int(entry["offset"]),
                    int(entry["length"]),
                )
                archive, start = archives.get(basename(name), (None, 0))
                if archive is None or not 0 <= offset <= archive.size - length:
                    raise BadArchive(
                        f"{path} has no stored {name} with a record at {offset}."
                    )
                metadata = (entry.get(field) for field in ("url", "mime", "digest"))
                yield path, *metadata, start + offset, length


def _fetch_records(path: str, entries: list[dict]) -> Iterator[warc.Record]:
    """Read records in offset order, coalescing contiguous ranges into a single request."""
    runs: list[list[dict]] = []
    prev_end = None
    for entry in entries:
        if entry["offset"] != prev_end:
            runs.append([])
        runs[-1].append(entry)
        prev_end = entry["offset"] + entry["length"]
    with storage.open_for_reading(path) as file:
        for run in runs:
            start = run[0]["offset"]
            data = zip_directory.read_exactly(
                file, start, sum(entry["length"] for entry in run)
            )
            for entry in run:
                relative_offset = entry["offset"] - start
                yield warc.parse_record(
                    data[relative_offset : relative_offset + entry["length"]]
                )
