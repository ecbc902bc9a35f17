"""Queries that run each operator on a full table in a data directory, with standard settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.llm import web_archives
from claimsift.llm.decontamination import find_contamination
from claimsift.llm.jaccard import JaccardJoin
from claimsift.llm.language_model import KneserNey
from claimsift.llm.licenses import scan_licenses, train_scanner
from claimsift.llm.line_dedup import drop_common_lines
from claimsift.llm.packing import pack_documents
from claimsift.llm.pii import bootstrap_tagger, find_personal_data
from claimsift.llm.pii_patterns import PATTERNS
from claimsift.llm.quality import evaluate_quality
from claimsift.llm.storage import create_scratch_dir
from claimsift.llm.token_store import read_token_store, write_token_store
from claimsift.llm.tokens import resolve_tokenizer_path
from claimsift.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by its distance from the baseline for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_docs = evaluate_quality(read_corpus_table(spark, data_dir))
    return scored_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to ZIP-packaged web archives, then read them back and summarize each record."""
    archive_dir = output_dir or create_scratch_dir(spark, "archives")
    web_archives.write_packages(
        read_corpus_table(spark, data_dir, "pages"), archive_dir
    )
    index = web_archives.read_index(web_archives.list_packages(spark, archive_dir))
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = (
        web_archives.read_records(index)
        .withColumns(payload_columns)
        .drop("payload", "url", "date")
    )
    resolved = web_archives.resolve_revisits(records, list(payload_columns))
    return resolved.select("page_id", *payload_columns, "record_type", "refers_to")


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    pieces = pack_documents(
        read_corpus_table(spark, data_dir), tokenizer_path or resolve_tokenizer_path()
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the pattern matches."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    docs = read_corpus_table(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    counts = (
        F.size(pattern_spans) - F.size(F.array_remove(pattern_spans["kind"], kind))
        for kind in PATTERNS
    )
    return find_personal_data(docs, bootstrap_tagger(docs)).select(
        "doc_id",
        *(
            count.cast("long").alias(f"n_{kind}")
            for kind, count in zip(PATTERNS, counts)
        ),
        F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with five-word shingle Jaccard similarity >= 0.75."""
    groups = JaccardJoin(read_corpus_table(spark, data_dir)).groups()
    return groups.select(
        "doc_id", F.col("n_shingles").cast("long"), "component_id", "component_size"
    )


def kneser_ney_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a trigram model with one in seven documents held out, then score every document."""
    docs = read_corpus_table(spark, data_dir)
    is_holdout = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = KneserNey.train(
        docs.filter(~is_holdout), output_dir or create_scratch_dir(spark, "model")
    )
    return model.score(docs).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by five or more documents and hash each document's remaining text."""
    return drop_common_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("document.text", F.lit("")), 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs in which a document contains at least 75% of a benchmark item's shingles."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).drop("row")


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's license and the paragraphs that contain a license statement."""
    docs = read_corpus_table(spark, data_dir)
    return scan_licenses(docs, train_scanner(docs))


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write each document's token ids to a compressed store, then read back and checksum them."""
    store_dir = output_dir or create_scratch_dir(spark, "tokens")
    docs = read_corpus_table(spark, data_dir)
    write_token_store(
        docs, store_dir, tokenizer_path or resolve_tokenizer_path(), end_id=2
    )
    tokenized_docs = read_token_store(spark, store_dir)
    return tokenized_docs.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


QUERIES = {
    query.__name__: query
    for query in (
        quality_outliers,
        archive_pages,
        pack_sequences,
        personal_data,
        jaccard_groups,
        kneser_ney_scores,
        dedup_lines,
        benchmark_leaks,
        license_families,
        store_token_ids,
    )
}
