"""Declared schemas of the twelve production-tracker tables.

Every reader in the library uses these schemas instead of inferring one, so
a file whose columns or types drift is caught at load time rather than
silently coerced. Timestamps carry no time zone (``TIMESTAMP_NTZ``), so the
session time zone never changes a value.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PROJECT_STATUS = _struct(("id", LongType()), ("name", StringType()))

PROJECT = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("code", StringType()),
    ("project_status_id", LongType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("fps", IntegerType()),
)

DEPARTMENT = _struct(("id", LongType()), ("name", StringType()), ("color", StringType()))

TASK_TYPE = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("short_name", StringType()),
    ("priority", IntegerType()),
    ("color", StringType()),
    ("for_entity", StringType()),
    ("department_id", LongType()),
)

TASK_STATUS = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("short_name", StringType()),
    ("color", StringType()),
    ("is_done", BooleanType()),
)

ENTITY_TYPE = _struct(("id", LongType()), ("name", StringType()))

PERSON = _struct(
    ("id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("email", StringType()),
    ("active", BooleanType()),
)

ENTITY = _struct(
    ("id", LongType()),
    ("name", StringType()),
    ("parent_id", LongType()),
    ("entity_type_id", LongType()),
    ("project_id", LongType()),
    ("nb_frames", IntegerType()),
    ("canceled", BooleanType()),
    ("description", StringType()),
    ("updated_at", TimestampNTZType()),
)

TASK = _struct(
    ("id", LongType()),
    ("project_id", LongType()),
    ("entity_id", LongType()),
    ("task_type_id", LongType()),
    ("task_status_id", LongType()),
    ("estimation", DoubleType()),
    ("duration", DoubleType()),
    ("retake_count", IntegerType()),
    ("start_date", TimestampNTZType()),
    ("due_date", TimestampNTZType()),
    ("real_start_date", TimestampNTZType()),
    ("end_date", TimestampNTZType()),
    ("last_comment_date", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
    ("assignees", ArrayType(LongType(), True)),
)

WORKING_FILE = _struct(
    ("id", LongType()),
    ("task_id", LongType()),
    ("person_id", LongType()),
    ("name", StringType()),
    ("revision", IntegerType()),
    ("size", LongType()),
    ("updated_at", TimestampNTZType()),
)

OUTPUT_FILE = _struct(
    ("id", LongType()),
    ("entity_id", LongType()),
    ("person_id", LongType()),
    ("task_type_id", LongType()),
    ("name", StringType()),
    ("revision", IntegerType()),
    ("updated_at", TimestampNTZType()),
)

TASK_COMMENT = _struct(
    ("id", LongType()),
    ("object_id", LongType()),
    ("person_id", LongType()),
    ("task_status_id", LongType()),
    ("text", StringType()),
    ("data", StringType()),
    ("checklist", StringType()),
    ("previews", ArrayType(LongType(), True)),
    ("created_at", TimestampNTZType()),
    ("updated_at", TimestampNTZType()),
)

DAY_OFF = _struct(
    ("id", LongType()),
    ("person_id", LongType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("description", StringType()),
)

PREVIEW_FILE = _struct(
    ("id", LongType()),
    ("revision", IntegerType()),
    ("extension", StringType()),
    ("created_at", TimestampNTZType()),
)

# Table name -> declared schema, in load order (lookups first).
TRACKER_SCHEMAS: dict[str, StructType] = {
    "project_status": PROJECT_STATUS,
    "project": PROJECT,
    "department": DEPARTMENT,
    "task_type": TASK_TYPE,
    "task_status": TASK_STATUS,
    "entity_type": ENTITY_TYPE,
    "person": PERSON,
    "entity": ENTITY,
    "task": TASK,
    "working_file": WORKING_FILE,
    "output_file": OUTPUT_FILE,
    "task_comment": TASK_COMMENT,
}

# Tables that only some trackers export; snapshots leave them out.
EXTRA_SCHEMAS: dict[str, StructType] = {"day_off": DAY_OFF, "preview_file": PREVIEW_FILE}

ALL_SCHEMAS = TRACKER_SCHEMAS | EXTRA_SCHEMAS

# Small, fixed-size lookup tables; everything else grows with the studio.
LOOKUP_TABLES = ("project_status", "project", "department", "task_type", "task_status", "entity_type")
