"""The vaccination view as a standing part of the catalog, fed by loads as they arrive.

Both report feeds are catalog tables and the view over them is persistent, so
any session on the same catalog reads current rows by name, without knowing
where the feeds are stored or who published the view.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panel_analytics.plans.epidemic import DEFAULT_PLACE
from panel_analytics.plans.vaccination import VIEW_NAME, vaccination_view_sql
from panel_analytics.schemas import CASE_REPORTS, VACCINATION_REPORTS
from panel_analytics.sources.sinks import append, create_table, drop_table, publish_view

#: Named with their database, so that a session's temporary views can't stand in for them.
DATABASE = "default"
CASES = f"{DATABASE}.case_reports"
DOSES = f"{DATABASE}.vaccination_reports"
VIEW = f"{DATABASE}.{VIEW_NAME}"


def create_catalog(spark: SparkSession, folder: str, place: str = DEFAULT_PLACE) -> None:
    """Creates both feed tables, empty, and publishes the view over them.

    Starting over drops the tables of an earlier run. Every run stores its rows in
    new folders, so none of the earlier ones come back.
    """
    drop_table(spark, VIEW)
    for name, schema in ((CASES, CASE_REPORTS), (DOSES, VACCINATION_REPORTS)):
        drop_table(spark, name)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        create_table(spark, name, columns, f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}")
    publish_view(spark, VIEW, vaccination_view_sql(place, CASES, DOSES), persistent=True)


def load_cases(reports: DataFrame) -> None:
    """Appends a load of case reports to its feed table."""
    append(reports.select(*CASE_REPORTS.names), CASES)


def load_doses(reports: DataFrame) -> None:
    """Appends a load of dose reports to its feed table."""
    append(reports.select(*VACCINATION_REPORTS.names), DOSES)


def read_catalog_view(spark: SparkSession) -> DataFrame:
    """All rows of the published view, from any session, with every load up to now."""
    for name in (CASES, DOSES):
        spark.catalog.refreshTable(name)
    return spark.table(VIEW)
