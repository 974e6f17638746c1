"""CSV import with a declared schema and a quarantine for rows that do not parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panel_analytics.schemas import INVOICE_LINES
from panel_analytics.sources.sinks import new_run_path

CORRUPT = "_corrupt_record"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType = INVOICE_LINES,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Reads CSV files with a header row and the given schema; an empty field is NULL.

    Quotes inside a quoted field are doubled, as in RFC 4180.

    The default mode stops on the first row that does not parse.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", mode)
        .option("nullValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def parse_csv(
    spark: SparkSession, path: str, schema: T.StructType = INVOICE_LINES
) -> DataFrame:
    """Typed rows plus ``_corrupt_record``, which holds the raw line of a row that failed.

    A row fails when a field does not parse as its type or when it has the wrong
    number of fields.
    """
    with_raw = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType())])
    return (
        spark.read.schema(with_raw)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("nullValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def ingest_csv(
    spark: SparkSession,
    path: str,
    folder: str,
    schema: T.StructType = INVOICE_LINES,
) -> tuple[DataFrame, DataFrame]:
    """Loads CSV exports into a typed Parquet table and sets unparsable rows aside.

    The CSV files are read once and written once, partitioned by outcome, into
    a new run folder under ``folder``, so the typed table (``outcome=parsed``)
    and the quarantine of raw lines (``outcome=quarantined``) are separate
    folders. A rerun writes a new run. Returns (table, quarantine) as read back.
    """
    parsed = parse_csv(spark, path, schema)
    outcome = F.when(F.col(CORRUPT).isNull(), F.lit("parsed")).otherwise(F.lit("quarantined"))
    root = new_run_path(folder)
    (
        parsed.select(*schema.names, F.col(CORRUPT).alias("raw_line"), outcome.alias("outcome"))
        .write.mode("errorifexists")
        .partitionBy("outcome")
        .parquet(root)
    )
    table = _read_or_empty(spark, f"{root}/outcome=parsed", schema)
    quarantine = _read_or_empty(
        spark, f"{root}/outcome=quarantined", T.StructType([T.StructField("raw_line", T.StringType())])
    )
    return table, quarantine


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
