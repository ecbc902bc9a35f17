"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``benchmark`` tables. All stages but the last preserve their input columns. See
each operator's docstring for how it handles nulls, duplicate rows and empty tables. Documents with
null or empty text are dropped in the first stage.
"""

from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsift.llm.decontamination import drop_contaminated
from claimsift.llm.jaccard import drop_near_duplicates
from claimsift.llm.line_dedup import drop_common_lines
from claimsift.llm.packing import pack_documents
from claimsift.llm.quality import drop_low_quality
from claimsift.llm.queries import read_corpus_table
from claimsift.llm.storage import create_scratch_dir
from claimsift.llm.tokens import resolve_tokenizer_path
from claimsift.sources import files
from claimsift.sources.batch_tables import SUCCESS_MARKER_OPTIONS
from claimsift.workspace import intermediates


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outliers for their language and source."""
    return drop_low_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents and recompute ``n_chars`` if present."""
    cleaned = drop_common_lines(docs).select("document.*")
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs, checksum and position in a packed sequence."""
    return pack_documents(docs, resolve_tokenizer_path()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_benchmark_items),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's Parquet output.

    Outputs are retained under ``output_dir`` if it is given. Rerunning with that directory resumes
    after the last completed stage. Nothing is overwritten: a stage that finds incomplete output
    writes to ``<name>-2``, and so on.
    """
    base_dir = output_dir or create_scratch_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = _resolve_attempt_dir(spark, f"{base_dir}/{name}")
        if not files.exists(spark, stage_dir):
            with intermediates():
                stage(spark, docs, sf_dir).write.options(
                    **SUCCESS_MARKER_OPTIONS
                ).parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def _resolve_attempt_dir(spark: SparkSession, base_path: str) -> str:
    """Return the directory of the completed attempt, or an unused path for the next attempt."""
    attempt_dirs = chain(
        [base_path], (f"{base_path}-{attempt}" for attempt in count(2))
    )
    return next(
        path
        for path in attempt_dirs
        if files.exists(spark, f"{path}/_SUCCESS") or not files.exists(spark, path)
    )
