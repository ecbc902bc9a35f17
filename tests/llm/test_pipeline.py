"""End-to-end pipeline tests on a corpus with one targeted case per stage."""

from pathlib import Path

import pytest

import corpus_pipeline
from claimsift.functions.literals import create_literal_df
from tests.comparing import get_file_mtimes, collect_rows
from tests.llm.corpora import documents, make_edge_case_rows, make_prose

FOOTER = "Subscribe to our newsletter for more of these stories"
QUESTION = "Which of the following planets has the largest number of known moons?"


def write_input_tables(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_literal_df(
        spark, [(1, QUESTION)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def ids_in(table):
    return sorted((doc_id for (doc_id,) in collect_rows(table, "doc_id")), key=str)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, output_dir):
    rows = [
        (doc_id, make_prose(150, doc_id) + f"\n{FOOTER}" * (doc_id < 6))
        for doc_id in range(40)
    ]
    rows += [
        (50, make_prose(150, "junk").replace(" ", "%%% ") + f"\n{FOOTER}"),
        (51, make_prose(160, 20)),
    ]
    rows += [
        (52, f"{make_prose(90, 'before')} {QUESTION} {make_prose(90, 'after')}"),
        *make_edge_case_rows(),
    ]
    data_dir = write_input_tables(spark, tmp_path, rows)
    packed_df = corpus_pipeline.run(spark, data_dir, output_dir)

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert {tuple(df.dtypes) for df in stage_dfs} == {
        tuple(documents(spark, []).dtypes)
    }
    quality_ids, line_deduped_ids, deduped_ids, decontaminated_ids = map(
        ids_in, stage_dfs
    )
    expected_ids = [*range(40), 9005, 9007, 9008, 9008, None, -(2**63), 2**63 - 1]
    assert (
        quality_ids
        == line_deduped_ids
        == sorted([*expected_ids, 51, 52, 9007, 9007], key=str)
    )
    assert (deduped_ids, decontaminated_ids) == (
        sorted([*expected_ids, 52], key=str),
        sorted(expected_ids, key=str),
    )
    assert collect_rows(
        stage_dfs[-1].filter(f"contains(text, '{FOOTER}')"), "doc_id"
    ) == [(5,)]
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()
    assert ids_in(packed_df.filter("piece = 0")) == decontaminated_ids

    finished_mtimes = get_file_mtimes(f"{output_dir}/decontamination")
    pieces = sorted(collect_rows(packed_df, "sequence_id", "offset", "ids_crc32"))
    Path(output_dir, "best_fit_packing/_SUCCESS").unlink()
    unfinished_mtimes = get_file_mtimes(f"{output_dir}/best_fit_packing")
    resumed_df = corpus_pipeline.run(spark, data_dir, output_dir)
    assert (
        sorted(collect_rows(resumed_df, "sequence_id", "offset", "ids_crc32")) == pieces
    )
    assert get_file_mtimes(f"{output_dir}/decontamination") == finished_mtimes
    assert get_file_mtimes(f"{output_dir}/best_fit_packing") == unfinished_mtimes
    rerun_df = corpus_pipeline.run(spark, data_dir, output_dir)
    assert set(rerun_df.inputFiles()) == set(resumed_df.inputFiles())


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_all_null_rows(spark, tmp_path, side_by_side, name):
    def check(name):
        data_dir = write_input_tables(spark, tmp_path / name, [])
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        nulls_df = create_literal_df(spark, [[None] * 5] * 2, schema)
        result_df = dict(corpus_pipeline.STAGES)[name](spark, nulls_df, data_dir)
        assert len(result_df.collect()) == (0 if name == "quality_rules" else 2)

    side_by_side(check, name)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [])).isEmpty()
