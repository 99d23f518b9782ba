"""Readers for the landed catalogue tables.

Schemas are always given, never inferred: inference would turn record ids and
dates into numbers and one-item credit lists into scalars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PERSON_ITEM = "STRUCT<type: STRING, name: STRUCT<family: STRING, given: STRING, _VALUE: STRING>>"
GROUP_ITEM = "STRUCT<type: STRING, name: STRING>"

# Column order and types of the nested catalogue record.
CATALOGUE_COLUMNS = [
    ("eprintid", "STRING"),
    ("date", "STRING"),
    ("publication", "STRING"),
    ("title", "STRING"),
    ("kw", "STRING"),
    ("eprint_status", "STRING"),
    ("metadata_visibility", "STRING"),
    ("full_text_status", "STRING"),
    ("lastmod", "TIMESTAMP_NTZ"),
    ("contributors", f"STRUCT<item: ARRAY<{PERSON_ITEM}>>"),
    ("group_contributors", f"STRUCT<item: ARRAY<{GROUP_ITEM}>>"),
    ("artists", "STRUCT<item: ARRAY<STRING>>"),
    ("creators", f"STRUCT<item: ARRAY<{PERSON_ITEM}>>"),
]
CATALOGUE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in CATALOGUE_COLUMNS)
CATALOGUE_COLUMN_NAMES = [name for name, _ in CATALOGUE_COLUMNS]

SAVED_SEARCH_SCHEMA = (
    "search_id BIGINT, mode STRING, terms STRING, requested_at TIMESTAMP_NTZ, output_file STRING"
)
RECORD_XML_SCHEMA = (
    "chunk_id BIGINT, export_file STRING, search_id BIGINT, exported_at TIMESTAMP_NTZ, xml STRING"
)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed catalogue: one row per landed record version."""
    return spark.read.schema(CATALOGUE_SCHEMA).parquet(table_path(data_dir, "catalogue_records"))


def read_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue searches that users saved or ran."""
    return spark.read.schema(SAVED_SEARCH_SCHEMA).parquet(table_path(data_dir, "saved_searches"))


def read_record_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export chunks, one `<eprint>` element (or a damaged one) per row."""
    return spark.read.schema(RECORD_XML_SCHEMA).parquet(table_path(data_dir, "record_xml"))
