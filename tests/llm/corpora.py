"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable
from functools import cache

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimsift.functions.literals import create_literal_df
from claimsift.llm.tokens import resolve_tokenizer_path

SYLLABLES = "ka lo mi tu ren sha vo pé dis um or ñe".split()

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row document key line words hash size kept count family ids dropped _word _bits".split()

LONG_TEXT_WORDS = 60_000

Row = tuple[int | None, str | None]

_load_tokenizer = cache(Tokenizer.from_file)


def make_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_prose(count: int, seed: object) -> str:
    """Generate ``count`` words of text, with ten words per sentence and thirty per line."""
    words = make_words(count, seed)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def reference_split_words(text: str | None, fold_case: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if fold_case else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def encode_text(
    text: str | None, eos_id: int, path: str | None = None
) -> tuple[int, ...]:
    """Tokenize the full text and return its token IDs followed by ``eos_id``."""
    encoding = _load_tokenizer(path or resolve_tokenizer_path()).encode(
        text or "", add_special_tokens=False
    )
    return (*encoding.ids, eos_id)


def make_edge_case_rows() -> list[Row]:
    """Return edge cases: nulls, empty and long texts, unusual characters, duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "Ünï cödé 日本語 \U0001f600 é İß \x00 \x1c\x85 <|endoftext|> it's"),
        (9005, make_prose(LONG_TEXT_WORDS, "long")),
        (9006, "x" * 20_000),
        *[(9007, make_prose(80, "repeated"))] * 3,
        (9008, make_prose(70, "one version")),
        (9008, make_prose(70, "another version")),
        (None, make_prose(90, "nameless")),
        (None, None),
        (-(2**63), make_prose(60, "least")),
        (2**63 - 1, make_prose(60, "greatest")),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a DataFrame from IDs and texts, with extra columns to expose name collisions."""
    df = create_literal_df(spark, rows, "doc_id long, text string").coalesce(3)
    metadata_cols = {
        "lang": F.lit("en"),
        "source": F.lit(None).cast("string"),
        "n_chars": F.lit(0).cast("long"),
    }
    return df.withColumns(
        metadata_cols | {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task fail at the end of its first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)
