"""Streaming running dose totals and global daily cases over arriving report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panel_analytics.functions import contains_text
from panel_analytics.plans.epidemic import DEFAULT_PLACE, countries
from panel_analytics.plans.vaccination import with_doses, with_running_doses
from panel_analytics.schemas import CASE_REPORTS, VACCINATION_REPORTS
from panel_analytics.sources.sinks import read_current, write_table
from panel_analytics.sources.versioned import read_all, read_latest, write_batch
from panel_analytics.streaming import run_to_end

PAIR_SCHEMA = T.StructType([
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("population", T.LongType()),
    T.StructField("doses", T.LongType()),
])

DAILY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("location", T.StringType()),
    T.StructField("new_cases", T.LongType()),
    T.StructField("new_deaths", T.LongType()),
])


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")


def running_doses(pairs: DataFrame) -> DataFrame:
    """Running dose totals per location over every kept pair so far (equal dates share a total)."""
    return with_running_doses(pairs).select(
        "continent",
        "location",
        "date",
        "population",
        F.col("doses").alias("new_vaccinations"),
        "total_vaccination_rolling",
    )


def stream_rolling_vaccinations(
    spark: SparkSession,
    cases: DataFrame,
    source: str,
    folder: str,
    checkpoint: str,
    place: str = DEFAULT_PLACE,
    files_per_batch: int | None = None,
    once: bool = True,
):
    """Running dose totals as dose reports arrive, joined to the full case reports.

    Each micro-batch's kept (case row, dose row) pairs are appended; the running
    totals are recomputed per location after every batch, so a late report for
    an earlier date raises all later totals. Result at ``<folder>/running``.
    """
    root = folder.rstrip("/")
    pairs_folder, out_folder = f"{root}/pairs", f"{root}/running"
    reader = spark.readStream.schema(VACCINATION_REPORTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    doses = (
        with_doses(reader.parquet(source))
        .where(contains_text("location", place))
        .where(F.col("doses") > 1)
        .select("location", "date", "doses")
    )
    case_rows = countries(cases).where(contains_text("location", place)).select(
        "continent", "location", "date", "population"
    )
    pairs = doses.join(case_rows, ["location", "date"], "inner").select(*PAIR_SCHEMA.names)

    def publish(df: DataFrame, batch_id: int) -> None:
        write_batch(df, pairs_folder, batch_id)
        kept = read_all(df.sparkSession, pairs_folder, PAIR_SCHEMA).drop("batch_id")
        write_table(running_doses(kept), out_folder)

    query = _trigger(
        pairs.writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint),
        once,
    ).start()
    if not once:
        return query
    run_to_end(query)
    return read_current(spark, out_folder)


def read_global_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily global new cases and deaths and reporting locations over everything so far."""
    per_location = read_latest(spark, folder, DAILY_SCHEMA, ["date", "location"])
    return per_location.groupBy("date").agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("locations"),
    )


def stream_global_daily_cases(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    once: bool = True,
):
    """Daily global totals from country rows as case reports arrive; late rows update past dates.

    State is one running sum per (date, location), so the distinct count of
    reporting locations stays exact without a distinct aggregate over the stream.
    """
    reader = spark.readStream.schema(CASE_REPORTS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    per_location = countries(reader.parquet(source)).groupBy("date", "location").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths")
    )
    query = _trigger(
        per_location.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: write_batch(df, table, bid))
        .option("checkpointLocation", checkpoint),
        once,
    ).start()
    if not once:
        return query
    run_to_end(query)
    return read_global_daily(spark, table)
