"""Test line deduplication against a Python reference, and the index across batches and restarts."""

import random
from collections import Counter, defaultdict

import pytest

from claimsift.llm.line_dedup import LineIndex, drop_common_lines
from claimsift.sources import files
from tests.comparing import get_physical_plan, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows

FOOTER = "Subscribe to our newsletter for more of these stories"


def reference_line_dedup(rows):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            doc_ids = doc_ids_by_line[normalize(line)]
            if (
                len(normalize(line)) < 40
                or len(doc_ids) < 5
                or doc_id == max(doc_ids - {None})
            ):
                retained_lines.append(line)
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize(("batches", "route"), [(1, "small"), (5, "large")])
def test_drop_common_lines_matches_unbatched_reference(spark, request, batches, route):
    if route == "large":
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(0)
    common_lines = [
        FOOTER,
        f" \t{FOOTER.upper()}\r",
        f" {FOOTER}",
        "é" * 40,
        "É" * 40,
        "😀" * 39,
        "Ü x" * 14,
        "Ü X" * 14,
        "",
    ]
    pool = common_lines * 10 + [f"{FOOTER} number {i}" for i in range(80)]
    rows = [
        (doc_id, "\n".join(rng.choices(pool, k=rng.randrange(12))))
        for doc_id in range(120)
    ]
    rows += (
        [(doc_id, "y" * 40) for doc_id in (200, 200, 201, 202, 203)]
        + [(None, FOOTER)]
        + make_edge_case_rows()
    )
    rows += [
        (doc_id, "z" * 40 + "\n" + "z" * 40) for doc_id in (None, 201, 202, 203, 204)
    ]
    docs = documents(spark, rows)
    cleaned_df = drop_common_lines(docs, batches=batches)
    actual = collect_rows(
        cleaned_df, "document.doc_id", "document.text", "n_lines", "n_dropped"
    )
    assert Counter(actual) == Counter(reference_line_dedup(rows))
    assert cleaned_df.select("document.*").columns == docs.columns
    assert not any(
        node in get_physical_plan(cleaned_df)
        for node in ("EvalPython", "InArrow", "InPandas")
    )


def test_index_resumes_after_restarts_and_compacts_runs(spark, output_dir, monkeypatch):
    def open_index():
        return LineIndex(spark, output_dir, fanout=2, buckets=2)

    def make_batch(day):
        return documents(
            spark,
            [(day, f"{FOOTER}\nThe news of day {day}, which no other day has had")],
        )

    def failing_write(*_):
        raise OSError("lost on purpose")

    run_counts = []
    for day in range(5):
        open_index().add(make_batch(day), f"day {day}")
        run_counts.append(open_index().runs_per_level)
        if day == 3:
            open_index().add(make_batch(9), "day 3")
            with monkeypatch.context() as patch, pytest.raises(OSError):
                patch.setattr(files, "write_text", failing_write)
                open_index().add(make_batch(8), "day 4")
            assert collect_rows(open_index().clean(make_batch(3)), "n_dropped") == [
                (0,)
            ]
    assert run_counts == [[1], [2], [1, 1], [2, 1], [1, 0, 1]]
    cleaned_df = open_index().clean(make_batch(0).union(make_batch(4)))
    assert dict(collect_rows(cleaned_df, "document.doc_id", "n_dropped")) == {
        0: 0,
        4: 1,
    }

    unseen_df = open_index().unseen(open_index().lines_of(make_batch(5)))
    plan_tree = get_physical_plan(unseen_df).split("\n\n")[0]
    assert (
        plan_tree.count("SortMergeJoin LeftAnti") == 2
        and plan_tree.count("Exchange") <= 2
    )
    assert collect_rows(unseen_df, "owner") == [(5,)]
