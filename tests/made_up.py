"""Builders for test input rows. All patients, providers and claims are synthetic."""

import itertools
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from claimsift.plans.inputs import Inputs
from claimsift.schemas import AMOUNT, TABLES

# The first day of one of the fixed 30-day windows.
BASE_DATE = date(2024, 1, 18)

_id_counter = itertools.count()


def day(offset: int) -> date:
    return BASE_DATE + timedelta(offset)


def make_timestamp(days: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a naive UTC timestamp at the given offset from the start of ``BASE_DATE``."""
    return datetime(BASE_DATE.year, BASE_DATE.month, BASE_DATE.day) + timedelta(
        days, **timedelta_kwargs
    )


def claim(amount: float | None = 100.0, start: int = 0, **columns: object) -> dict:
    """Build a claim row with unique claim, patient and provider IDs unless overridden."""
    row_id = next(_id_counter)
    return {
        "claimid": f"CLM{row_id}",
        "beneid": f"BENE{row_id}",
        "provider": f"PRV{row_id}",
        "claimstartdt": str(day(start)),
        "claimenddt": str(day(start)),
        AMOUNT: amount,
        "received_at": make_timestamp(start + 1),
    } | columns


def make_stay(admission_day: int, discharge_day: int, **columns: object) -> dict:
    dates = {
        "admissiondt": str(day(admission_day)),
        "dischargedt": str(day(discharge_day)),
    }
    return claim(start=admission_day, **dates | columns)


def patient(beneid: str | None, conditions: int = 0, **columns: object) -> dict:
    condition_codes = {
        f"chroniccond_{n}": 1 if n <= conditions else 2 for n in range(1, 12)
    }
    defaults = {
        "beneid": beneid,
        "dob": "1950-06-01",
        "dod": "NA",
        "received_at": make_timestamp(),
    }
    return defaults | condition_codes | columns


def make_label(provider: str | None, potential_fraud: str | None = "Yes") -> dict:
    return {"provider": provider, "potentialfraud": potential_fraud}


def make_stage_row(fraud_score: float | None = 0.9, **columns: object) -> dict:
    """Build a row for the alert staging table."""
    return {
        "claimid": f"CLM{next(_id_counter)}",
        "provider": "P",
        "flag_type": "DUPLICATE_CLAIM",
        "claimstartdt": BASE_DATE,
        AMOUNT: 100.0,
        "risk_score": 0.7,
        "fraud_score": fraud_score,
        "scored_at": make_timestamp(),
        "loaded_at": make_timestamp(),
    } | columns


def make_claim_file(file_id: int, csv_text: str, **columns: object) -> dict:
    defaults = {
        "file_path": f"landing/{file_id}.csv",
        "feed": "outpatient",
        "received_at": make_timestamp(),
    }
    return defaults | {"file_id": file_id, "csv_text": csv_text} | columns


def make_stump(
    feature: int,
    threshold: float,
    left_value: float,
    right_value: float,
    model_name: str = "a",
) -> dict:
    """Build a decision tree with a single split."""
    return {
        "tree_id": next(_id_counter),
        "model_name": model_name,
        "split_feature": [feature, -1, -1],
        "split_value": [threshold, 0.0, 0.0],
        "left_child": [1, -1, -1],
        "right_child": [2, -1, -1],
        "node_value": [0.0, left_value, right_value],
    }


class Tables:
    """A directory of all input tables, initially empty. ``add`` appends a file per given table."""

    def __init__(self, spark: SparkSession, data_dir: Path):
        self.spark = spark
        self.dir = str(data_dir)
        self.add(**dict.fromkeys(TABLES, ()))

    def add(self, **rows_by_table: Iterable[dict]) -> "Tables":
        for name, rows in rows_by_table.items():
            table_dir = Path(self.dir, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(TABLES[name], timestamp_utc=False)
            table = pa.Table.from_pylist(list(rows), schema)
            # Write to a hidden file, then rename, so a running stream never reads a partial file.
            pq.write_table(table, table_dir / ".landing")
            (table_dir / ".landing").rename(table_dir / f"{next(_id_counter)}.parquet")
        return self

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.dir)


def add_edge_case_rows(tables: Tables, files: int = 4, seed: int = 0) -> Tables:
    """Populate ``tables`` with nulls, ties, duplicates and hot keys holding a third of the rows."""
    rng = random.Random(seed)

    def random_id(prefix: str, cardinality: int) -> str | None:
        edge_case = rng.choice(
            [None, "", f" {prefix}1", f"{prefix.lower()}1", "é", "\U0001f600", "Ａ"]
        )
        return rng.choices(
            [f"{prefix}0", f"{prefix}{rng.randrange(cardinality)}", edge_case],
            [33, 62, 5],
        )[0]

    def random_date(offset: int) -> str | None:
        edge_case = rng.choice(
            [None, "", "NA", "2024-02-30", "2024-3-5", "1969-12-31", "9999-12-31"]
        )
        return edge_case if rng.random() < 0.06 else str(day(offset))

    def random_timestamp(offset: int) -> datetime:
        return make_timestamp(
            offset + rng.choice([1, 2, 7, 100, 130, 360]), hours=rng.choice([0, 0, 23])
        )

    def random_claim() -> dict:
        start = rng.choice([rng.randrange(4), rng.randrange(150)])
        end = start + rng.randrange(-1, 12)
        return {
            "claimid": rng.choices(
                [random_id("C", 20), f"C{rng.randrange(9000)}"], [1, 5]
            )[0],
            "beneid": random_id("B", 40),
            "provider": random_id("P", 30),
            "claimstartdt": random_date(start),
            "claimenddt": random_date(end),
            "admissiondt": random_date(start),
            "dischargedt": random_date(end),
            AMOUNT: rng.choice(
                [None, -5.0, 50.0, 50.0, 80.0, round(rng.lognormvariate(5, 1.5))]
            ),
            "deductibleamtpaid": rng.choice([None, 0.0, 10.0]),
            "attendingphysician": f"D{rng.randrange(9000)}",
            "operatingphysician": random_id("D", 20) if rng.random() < 0.02 else None,
            "received_at": random_timestamp(start),
        }

    def random_patient() -> dict:
        dates = {
            "dob": random_date(-25_000),
            "dod": rng.choice(["NA", "NA", random_date(60)]),
        }
        received_at = random_timestamp(rng.randrange(0, 60, 10))
        return patient(
            random_id("B", 45), rng.randrange(3), received_at=received_at, **dates
        )

    def random_stage_row() -> dict:
        claim_columns = (
            "claimid",
            "provider",
            "attendingphysician",
            "operatingphysician",
            AMOUNT,
        )
        return {
            name: value
            for name, value in random_claim().items()
            if name in claim_columns
        } | {
            "claimstartdt": rng.choice([None, day(0), day(30), day(95)]),
            "flag_type": rng.choice([None, "A", "A", "A ", "a", "B"]),
            "is_fraud": rng.choice([None, 0, 1]),
            "risk_score": rng.choice([None, 0.5, 0.7, 0.8]),
            "fraud_score": rng.choice([None, 0.5, 0.7, 0.75, rng.random()]),
            "flagged_at": rng.choice(
                [None, random_timestamp(0) + timedelta(microseconds=1)]
            ),
            "scored_at": rng.choice([None, random_timestamp(0)]),
            "loaded_at": random_timestamp(rng.randrange(0, 28, 7)),
        }

    label_values = ["Yes", " yes ", "\tYes", "No", "No", "No", "Y", "", None]
    for _ in range(files):
        visits = [random_claim() for _ in range(200)]
        tables.add(
            raw_outpatient=visits + visits[:15],
            raw_inpatient=[random_claim() for _ in range(40)],
            raw_beneficiary=[random_patient() for _ in range(10)],
            raw_labels=[
                make_label(f"P{rng.randrange(35)}", rng.choice(label_values))
                for _ in range(8)
            ],
            fraud_alerts_stage=[random_stage_row() for _ in range(100)],
        )
    trees = [
        make_stump(0, 80, -1, 1),
        make_stump(5, 1, -0.4, 0.6),
        make_stump(2, 3, -1, 1, model_name="b"),
    ]
    return tables.add(model_trees=trees)
