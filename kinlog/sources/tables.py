"""Explicit schemas of the raw tables and a reader that enforces them.

Every reader passes its schema to Spark, so nothing is inferred. A column that a
file lacks reads as NULL; the ledger audit compares the file's own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 25 ledger columns, in sheet order.
LEDGER_COLUMNS = [
    "Processed", "Date", "Day", "Morning", "Lunch", "Evening", "Bedtime", "Bedtime_2",
    "Bowel", "Movi", "Emerg_Call", "Carer_Eme", "Condition_C", "Condition_Num", "Daily_Notes",
    "Weather_Summary", "Weather_Avg", "Weather_Min", "Weather_Max", "Weather_Condition",
    "Switchbot_Summary", "Switchbot_Avg", "Switchbot_Min", "Switchbot_Max", "File_Name",
]

_OCR_BLOCK = (
    "struct<Id:string, BlockType:string, Text:string, RowIndex:int, ColumnIndex:int, Confidence:double, "
    "Relationships:array<struct<Type:string, Ids:array<string>>>>"
)
_NOTICE_RECORD = (
    "struct<eventName:string, s3:struct<bucket:struct<name:string>, object:struct<key:string, size:bigint>>>"
)
_LOG_DAY = (
    "struct<date:string, bowelMovements:array<struct<time:string, bristol:int, volumeMl:int>>, "
    "movicol:array<struct<time:string, doseSachets:int>>>"
)
_CANDIDATE = (
    "struct<candidate_id:string, generator:string, "
    "statements:array<struct<text:string, fact_ids:array<string>>>>"
)

SCHEMAS: dict[str, str] = {
    "care_subjects": (
        "subject_id bigint, patient_id string, pseudonym string, care_team_id string, source string, "
        "location_id string, device_id string, timezone string, enrolled_on date"
    ),
    "weather_responses": (
        "fetch_id bigint, location_id string, query_date string, fetched_at timestamp, http_status int, body string"
    ),
    "ocr_documents": f"doc_key string, bucket string, analyzed_at timestamp, blocks array<{_OCR_BLOCK}>",
    "intake_notices": f"notice_id bigint, received_at timestamp, records array<{_NOTICE_RECORD}>",
    "object_tags": "object_key string, bucket string, tags map<string,string>, read_at timestamp",
    "sensor_payloads": (
        "payload_id bigint, device_id string, subject_id bigint, polled_at timestamp, stored_at timestamp, "
        "event_id string, body string"
    ),
    "telemetry_history": "subject_id bigint, line_no bigint, timestamp string, temperature string, event_id string",
    "ledger_rows": "subject_id bigint, row_id bigint, " + ", ".join(f"{c} string" for c in LEDGER_COLUMNS),
    "care_logs": (
        f"log_id bigint, patientId string, careTeamId string, source string, exported_at timestamp, "
        f"days array<{_LOG_DAY}>"
    ),
    "care_events": "event_row_id bigint, received_at timestamp, body string",
    "care_records": "record_path string, received_at timestamp, body string",
    "fhir_bundles": (
        f"bundle_path string, bundle_id string, received_at timestamp, body string, response_body string, "
        f"readback_body string, candidates array<{_CANDIDATE}>"
    ),
    "derived_bundles": "derived_path string, source_path string, overlay string, created_at timestamp, body string",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "release_files": "file_id bigint, release_id string, path string, content string",
}


# Row-rich tables whose every row needs text parsing (JSON bodies, timestamps, documents). Tables read
# mostly as a few large documents (bundles, records) are left as scanned: their rules fan out over many
# sub-plans, where an extra exchange per read costs more than it saves.
PARSE_HEAVY = {"sensor_payloads", "telemetry_history", "care_events", "documents"}


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over the session's parallelism when it yields fewer partitions than cores.

    A table stored as a few large row groups would otherwise be parsed by a
    few tasks. Large tables already scan as many partitions, so on a cluster
    this adds no shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table as Parquet with its declared schema (parse-heavy tables spread over the cores)."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return spread(df) if name in PARSE_HEAVY else df
