"""Column names and schema definitions for the library's input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MEASURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")
LABEL = "species"
FLOWER_COLUMNS = (*MEASURES, LABEL)

# Scoring inputs add a unit suffix to each measure name.
MEASURE_TO_FEATURE = {measure: f"{measure}_cm" for measure in MEASURES}
FEATURES = tuple(MEASURE_TO_FEATURE.values())

# Expected species, ordered by class index.
SPECIES = ("setosa", "versicolor", "virginica")

BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TEXT_PAIRS = ArrayType(build_schema(name=STRING, value=STRING))
NUMBER_PAIRS = ArrayType(build_schema(name=STRING, value=DOUBLE))

FLOWER = build_schema(**dict.fromkeys(MEASURES, DOUBLE), species=STRING)

LANDING_FILES = build_schema(
    file_id=LONG,
    path=STRING,
    source=STRING,
    batch_id=STRING,
    arrived_at=TIMESTAMP,
    file_format=STRING,
    content=STRING,
)

MEASUREMENTS = build_schema(
    specimen_id=LONG,
    **dict.fromkeys(MEASURES, DOUBLE),
    species=STRING,
    ingestion_timestamp=TIMESTAMP,
    source=STRING,
    batch_id=STRING,
)

SCORING_SAMPLES = build_schema(
    sample_id=LONG, **dict.fromkeys(FEATURES, DOUBLE), requested_at=TIMESTAMP
)

SCORED_HISTORY = build_schema(
    prediction_id=LONG,
    **dict.fromkeys(FEATURES, DOUBLE),
    predictions=INT,
    confidence=DOUBLE,
    inference_timestamp=TIMESTAMP,
    model_name=STRING,
    model_version=STRING,
    species=STRING,
)

MODEL_RUNS = build_schema(
    run_id=STRING,
    experiment_id=LONG,
    run_name=STRING,
    model_name=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    status=STRING,
    input_table=STRING,
    params=TEXT_PAIRS,
    metrics=NUMBER_PAIRS,
    artifacts=ArrayType(STRING),
)

STAGE_CHANGES = build_schema(
    change_id=LONG, model_name=STRING, version=INT, stage=STRING, changed_at=TIMESTAMP
)

LOG_LINES = build_schema(
    log_file_id=LONG,
    line_no=INT,
    application=STRING,
    host=STRING,
    environment=STRING,
    line=STRING,
)

LOG_DOCUMENTS = build_schema(
    log_id=LONG,
    logged_at=TIMESTAMP,
    received_at=TIMESTAMP,
    level=STRING,
    logger=STRING,
    message=STRING,
    pipeline_name=STRING,
    pipeline_status=STRING,
    table_name=STRING,
    metric_name=STRING,
    metric_value=DOUBLE,
    execution_time_seconds=DOUBLE,
    record_count=LONG,
    error_details=STRING,
    environment=STRING,
    host=STRING,
    application=STRING,
)

MONITOR_CALLS = build_schema(
    call_id=LONG,
    job_run_id=LONG,
    parent_run_id=LONG,
    called_at=TIMESTAMP,
    kind=STRING,
    subject=STRING,
    error_text=STRING,
    passed=BOOLEAN,
    facts=TEXT_PAIRS,
    environment=STRING,
)

TELEMETRY_RECORDS = build_schema(
    record_id=LONG,
    service_name=STRING,
    recorded_at=TIMESTAMP,
    kind=STRING,
    name=STRING,
    amount=LONG,
    ended_at=TIMESTAMP,
    detail=STRING,
)

VECTOR_PAIRS = build_schema(
    pair_id=LONG,
    feed=STRING,
    created_at=TIMESTAMP,
    v1=ArrayType(DOUBLE),
    v2=ArrayType(DOUBLE),
)

JOB_LISTINGS = build_schema(listing_id=LONG, environment=STRING, body=STRING)

INPUT_SCHEMAS = {
    "landing_files": LANDING_FILES,
    "measurements": MEASUREMENTS,
    "scoring_samples": SCORING_SAMPLES,
    "scored_history": SCORED_HISTORY,
    "model_runs": MODEL_RUNS,
    "stage_changes": STAGE_CHANGES,
    "log_lines": LOG_LINES,
    "log_documents": LOG_DOCUMENTS,
    "monitor_calls": MONITOR_CALLS,
    "telemetry_records": TELEMETRY_RECORDS,
    "vector_pairs": VECTOR_PAIRS,
    "job_listings": JOB_LISTINGS,
}
