"""Scans of the three input tables.

Tables are read with their declared schema, so a file whose types drift fails
loudly instead of silently changing results, and Catalyst can push filters and
prune columns into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panel_analytics.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder holding one ``<name>.parquet`` per table."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan(spark: SparkSession, name_or_path: str) -> DataFrame:
    """All columns of a table given a catalog name (``db.table``) or a Parquet path."""
    if "/" in name_or_path or name_or_path.endswith(".parquet"):
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads ``<base_dir>/<name>.parquet``, with the declared schema when one exists."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "invoice_lines")


def case_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "case_reports")


def vaccination_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vaccination_reports")
