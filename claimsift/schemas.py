"""Schemas for the input tables and every stored layer."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = "inscclaimamtreimbursed"
INPATIENT = "INPATIENT"
OUTPATIENT = "OUTPATIENT"
CONDITION_PREFIX = "chroniccond_"

# Claims that match on these columns bill the same service.
SERVICE_KEY = ["provider", "beneid", AMOUNT, "claimstartdt"]

# Model features, in the index order used by the stored trees.
FEATURES = [
    AMOUNT,
    "deductibleamtpaid",
    "claim_duration_days",
    "los_days",
    "patient_age",
    "chronic_condition_count",
]

# Maps column names still used by older claim feeds to their current names.
LEGACY_COLUMN_NAMES = {
    "clmfromdt": "claimstartdt",
    "clmthrudt": "claimenddt",
    "clmadmitdt": "admissiondt",
    "clmdischargedt": "dischargedt",
    "inpatientclaimamrtreimbursed": AMOUNT,
    "insuranceclaimamtreimbursed": AMOUNT,
}

_BOOLEAN = BooleanType()
_DATE = DateType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampType()


def _build_schema(*base_schemas: StructType, **extra_fields: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in extra_fields.items()]
    )


_IDS = _build_schema(claimid=_STRING, beneid=_STRING, provider=_STRING)
_BILL = _build_schema(
    inscclaimamtreimbursed=_DOUBLE,
    deductibleamtpaid=_DOUBLE,
    attendingphysician=_STRING,
    operatingphysician=_STRING,
)
_CLAIM = _build_schema(_IDS, claim_type=_STRING, claimstartdt=_DATE, claimenddt=_DATE)
_FLAG = _build_schema(
    _CLAIM,
    _BILL,
    patient_age=_INT,
    chronic_condition_count=_INT,
    claim_duration_days=_INT,
    los_days=_INT,
    is_fraud=_INT,
    flag_type=_STRING,
    flag_description=_STRING,
    risk_score=_DOUBLE,
)

# A raw claim line from the feeds; dates remain strings until curation.
CLAIM_LINE = _build_schema(
    _build_schema(
        _IDS,
        claimstartdt=_STRING,
        claimenddt=_STRING,
        admissiondt=_STRING,
        dischargedt=_STRING,
    ),
    _BILL,
    clm_pass_bhnd_code_1=_STRING,
)
RAW_INPATIENT = _build_schema(CLAIM_LINE, received_at=_TIMESTAMP)
RAW_OUTPATIENT = StructType(
    [
        field
        for field in RAW_INPATIENT
        if field.name not in ("admissiondt", "dischargedt")
    ]
)
RAW_BENEFICIARY = _build_schema(
    beneid=_STRING,
    dob=_STRING,
    dod=_STRING,
    gender=_INT,
    **{f"{CONDITION_PREFIX}{number}": _INT for number in range(1, 12)},
    received_at=_TIMESTAMP,
)
RAW_LABELS = _build_schema(provider=_STRING, potentialfraud=_STRING)
CLAIM_FILES = _build_schema(
    file_id=_LONG,
    file_path=_STRING,
    feed=_STRING,
    received_at=_TIMESTAMP,
    csv_text=_STRING,
)
INGESTED_LINE = _build_schema(_build_schema(file_id=_LONG, feed=_STRING), RAW_INPATIENT)

# One row per tree. A model stored without feature_order uses the order in FEATURES.
MODEL_TREES = _build_schema(
    tree_id=_LONG,
    model_name=_STRING,
    split_feature=ArrayType(_INT),
    split_value=ArrayType(_DOUBLE),
    left_child=ArrayType(_INT),
    right_child=ArrayType(_INT),
    node_value=ArrayType(_DOUBLE),
    feature_order=ArrayType(_STRING),
)

CURATED = _build_schema(
    _build_schema(_CLAIM, admissiondt=_DATE, dischargedt=_DATE),
    _BILL,
    clm_pass_bhnd_code_1=_STRING,
    claim_duration_days=_INT,
    los_days=_INT,
    patient_age=_INT,
    chronic_condition_count=_INT,
    is_fraud=_INT,
    is_deceased=_BOOLEAN,
    claim_year=_INT,
    claim_month=_INT,
)
FLAGGED = _build_schema(_FLAG, flagged_at=_TIMESTAMP, claim_year=_INT, claim_month=_INT)
SCORED = _build_schema(FLAGGED, fraud_score=_DOUBLE, scored_at=_TIMESTAMP)

# Columns supplied by a load; the stage and alerts tables each add their own timestamp.
ALERT_PAYLOAD = _build_schema(
    _FLAG, fraud_score=_DOUBLE, flagged_at=_TIMESTAMP, scored_at=_TIMESTAMP
)
STAGE = _build_schema(ALERT_PAYLOAD, loaded_at=_TIMESTAMP)
NUMBERED_STAGE = _build_schema(STAGE, load_no=_INT)
ALERTS = _build_schema(ALERT_PAYLOAD, processed_at=_TIMESTAMP)

TABLES = {
    "raw_inpatient": RAW_INPATIENT,
    "raw_outpatient": RAW_OUTPATIENT,
    "raw_beneficiary": RAW_BENEFICIARY,
    "raw_labels": RAW_LABELS,
    "claim_files": CLAIM_FILES,
    "fraud_alerts_stage": STAGE,
    "model_trees": MODEL_TREES,
}
