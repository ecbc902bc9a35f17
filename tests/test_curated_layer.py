"""Tests for the curated layer: full runs, file streams, reprocessing and compaction."""

from pathlib import Path

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet
import pytest
from claimsift.plans.curated_layer import compact_curated_layer
from claimsift.schemas import AMOUNT
from claimsift.sources import files
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import claim, day, make_timestamp, make_stay

LEGACY_HEADERS = {
    "claimid": " ClaimID ",
    "claimstartdt": "ClmFromDt",
    AMOUNT: "InsuranceClaimAmtReimbursed",
}


def raise_io_error(*_):
    raise OSError("lost on purpose")


def write_claim_file(source_dir, feed, filename, row, header_mapping):
    """Write a Parquet or CSV file containing one claim row, without ``received_at``."""
    full_row = {
        "deductibleamtpaid": 0.0,
        "attendingphysician": "D",
        "operatingphysician": "E",
    } | row
    headers = {column: header_mapping.get(column, column) for column in full_row} | {
        "received_at": None
    }
    table = pa.table(
        {
            headers[column]: [value]
            for column, value in full_row.items()
            if headers[column]
        }
    )
    path = Path(source_dir, feed + Path(filename).suffix, filename)
    path.parent.mkdir(parents=True, exist_ok=True)
    (pyarrow.csv.write_csv if path.suffix == ".csv" else pyarrow.parquet.write_table)(
        table, path
    )


def test_compaction_rewrites_only_partitions_with_too_many_files(spark, tables):
    arrivals = [{"received_at": make_timestamp(days)} for days in (1, 2, 40, 400)]
    undated_claims = [
        claim(5.0, claimstartdt="NA", **arrival) for arrival in arrivals[2:]
    ]
    tables.add(
        raw_outpatient=[claim(**arrival) for arrival in arrivals] + undated_claims,
        raw_inpatient=[make_stay(0, 1)],
    )
    assert_same_rows(
        collect_rows(compact_curated_layer(spark, tables.dir).drop("bytes_before")),
        [
            (2024, 1, "OUTPATIENT", 3, 3, 1, True, 4, 400.0),
            (None, None, "OUTPATIENT", 2, 2, 1, True, 2, 10.0),
            (2024, 1, "INPATIENT", 1, 1, 1, False, 1, 100.0),
        ],
    )
