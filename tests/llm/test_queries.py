"""Test each query against DuckDB or a reference calculation, and on empty tables."""

import hashlib
import zlib
from functools import partial

import duckdb
import numpy as np
import pytest

from claimsift.equivalent_sql import build_equivalent_sql, has_equivalent_sql
from claimsift.llm.queries import QUERIES, read_corpus_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import documents, encode_text, make_prose

TABLES = ("documents", "pages", "benchmark")


@pytest.fixture(scope="module")
def empty_dir(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        read_corpus_table(spark, sample_dir, table).limit(0).write.parquet(
            f"{data_dir}/{table}.parquet"
        )
    return str(data_dir)


def check_against_sql(spark, data_dir, name):
    connection = duckdb.connect()
    for table in TABLES:
        connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(build_equivalent_sql(name))
    result_df = QUERIES[name](spark, data_dir)
    actual = collect_rows(result_df, *expected.columns)
    assert_same_rows(actual, expected.fetchall())
    assert actual and not any(
        node in get_physical_plan(result_df) for node in ("Cartesian", "NestedLoop")
    )


def check_empty(spark, data_dir, name):
    assert QUERIES[name](spark, data_dir).collect() == []


@pytest.mark.parametrize("name", list(filter(has_equivalent_sql, QUERIES)))
def test_query_matches_duckdb_on_sample_tables(spark, sample_dir, side_by_side, name):
    side_by_side(partial(check_against_sql, spark, sample_dir), name)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_dir, side_by_side, name):
    side_by_side(partial(check_empty, spark, empty_dir), name)


def test_checksums_match_reference_token_ids(spark, sample_dir):
    def checksum(ids):
        return zlib.crc32(np.array(ids, "<u4"))

    expected_pieces = []
    expected_stored = []
    start = 0
    for doc_id, text in sorted(
        collect_rows(read_corpus_table(spark, sample_dir), "doc_id", "text")
    ):
        ids = encode_text(text, 0)
        chunks = {pos: ids[pos : pos + 2048] for pos in range(0, len(ids), 2048)}
        expected_pieces += [
            (doc_id, pos // 2048, pos, len(chunk), checksum(chunk))
            for pos, chunk in chunks.items()
        ]
        expected_stored.append((doc_id, start, len(ids), checksum((*ids[:-1], 2))))
        start += len(ids)
    packed_rows = collect_rows(QUERIES["pack_sequences"](spark, sample_dir))
    assert sorted(row[:5] for row in packed_rows) == expected_pieces
    assert len({row[5] for row in packed_rows}) <= 1.01 * start / 2048
    stored_rows = collect_rows(QUERIES["store_token_ids"](spark, sample_dir))
    assert sorted(row[:4] for row in stored_rows) == expected_stored


def test_license_families_match_notices_in_sample_documents(spark, sample_dir):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    texts = collect_rows(read_corpus_table(spark, sample_dir), "doc_id", "text")
    expected = {
        doc_id: [family for family in markers if markers[family] in text]
        for doc_id, text in texts
    }
    actual = collect_rows(
        QUERIES["license_families"](spark, sample_dir), "doc_id", "families"
    )
    assert dict(actual) == expected and any(expected.values())


def test_pii_counts_and_digest_cover_pattern_matches_and_list_covers_all_spans(
    spark, tmp_path
):
    # The address and numbers are synthetic test data.
    text = "😀 1.2.3.4@mail.example lo (555) 010-4477 mi +1 555 010 4477 tu 4111111111111111."
    rows = [
        (1, text),
        (2, None),
        *((doc_id, make_prose(80, doc_id)) for doc_id in range(3, 100)),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_rows(
        QUERIES["personal_data"](spark, str(tmp_path)).filter("doc_id < 3")
    )
    leading_spans = "email:2:22,ip:2:9"
    trailing_spans = "phone:44:59,card:63:79"
    digest = hashlib.sha256(f"{leading_spans},{trailing_spans}".encode()).hexdigest()
    assert sorted(actual) == [
        (1, 1, 1, 1, 1, digest, f"{leading_spans},phone:26:40,{trailing_spans}"),
        (2, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
