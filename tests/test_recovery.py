"""Views that follow their sources, drops, and jobs that were stopped half-way."""

import datetime as dt
import uuid

import pytest

from panel_analytics.plans import cohorts, retail
from panel_analytics.plans.merge import CleanLinesTable
from panel_analytics.session import fresh_path
from panel_analytics.sources import create_table, drop_table, publish_files, publish_view
from tests.fixtures import RETAIL_ROWS, retail_df


def test_a_published_view_shows_new_source_files(spark):
    path = fresh_path(spark, "tests", "source")
    spark.range(3).write.parquet(path)
    publish_files(spark, "arrivals", path)
    view = publish_view(spark, "doubled_arrivals", "SELECT id * 2 AS twice FROM arrivals")
    assert view.count() == 3
    spark.range(4).write.mode("append").parquet(path)
    assert spark.table("doubled_arrivals").count() == 7


def test_persistent_views_and_drops_of_both_kinds(spark):
    name = f"t_{uuid.uuid4().hex}"
    create_table(spark, name, "x int", fresh_path(spark, "tests", "table"))
    spark.sql(f"INSERT INTO {name} VALUES (1), (2)")
    publish_view(spark, f"{name}_view", f"SELECT x + 1 AS y FROM {name}", persistent=True)
    assert spark.newSession().table(f"{name}_view").count() == 2
    drop_table(spark, f"{name}_view")
    spark.range(1).createOrReplaceTempView(name)
    drop_table(spark, name)
    assert not spark.catalog.tableExists(name) and not spark.catalog.tableExists(f"{name}_view")
    with pytest.raises(ValueError):
        publish_view(spark, name, spark.range(1), persistent=True)


def test_a_merge_goes_on_after_an_unfinished_first_ledger_entry(spark):
    folder = fresh_path(spark, "tests", "merge")
    table = CleanLinesTable(spark, folder)
    jvm = spark.sparkContext._jvm
    for left_behind in ("segments/batch_id=1", "ledger/entry-1/_temporary"):
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{left_behind}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    assert table.merge("b0", retail_df(spark, RETAIL_ROWS[:5])) and not table.merge("b0", retail_df(spark))
    assert table.merge("b1", retail_df(spark, RETAIL_ROWS[5:]))
    assert table.current().count() == retail.clean_lines(retail_df(spark)).count()


def test_no_forecast_for_periods_that_no_cohort_has_reached(spark):
    months = [dt.datetime(2011, m, 3) for m in (1, 2, 3)]
    rows = [(f"I{c}{k}", "S1", "mug", 1, months[k], 1.0, c, "UK") for c in range(6) for k in range(c % 3, 3)]
    membership = cohorts.cohort_membership(retail.clean_facts(retail_df(spark, rows), with_price=False))
    found = cohorts.retention_forecast(membership).collect()
    assert all((r.forecast_customers is None) == (r.period > 3) for r in found)
