"""Jobs that write tables: reruns, snapshots, views, staging, merges and CSV quarantine."""

import datetime as dt
import uuid

from panel_analytics.plans import retail, vaccination, vaccination_catalog
from panel_analytics.plans.merge import CleanLinesTable
from panel_analytics.session import stable_path
from panel_analytics.sources import csv as csv_source
from panel_analytics.sources.sinks import (
    append, create_table, drop_table, materialize, publish_view,
)
from tests.fixtures import RETAIL_ROWS, VACC_ROWS, cases_df, retail_df, vacc_df


def _folder(spark, name):
    return stable_path(spark, "tests", f"{name}-{uuid.uuid4().hex}")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is not None, v) for v in t])


def test_snapshot_is_fixed_and_view_is_live(spark):
    folder = _folder(spark, "sinks")
    spark.createDataFrame([(1,), (2,)], "x long").createOrReplaceTempView("src_table")
    snap = materialize(spark.table("src_table"), "src_snapshot", f"{folder}/snap")
    view = publish_view(spark, "src_live", "SELECT x * 10 AS y FROM src_table")
    spark.createDataFrame([(5,)], "x long").createOrReplaceTempView("src_table")
    assert sorted(r.x for r in snap.collect()) == [1, 2]
    assert [r.y for r in spark.table("src_live").collect()] == [50]
    assert view is not None


def test_create_append_drop(spark):
    folder = _folder(spark, "tables")
    drop_table(spark, "missing_table_for_test")
    create_table(spark, "typed_for_test", "a VARCHAR(5), b DECIMAL(18,0)", f"{folder}/t1")
    append(spark.createDataFrame([("x", 1.6)], "p string, q double"), "typed_for_test")
    append(spark.createDataFrame([("y", 2.0)], "p string, q double"), "typed_for_test")
    rows = sorted(spark.table("typed_for_test").collect())
    assert [(r.a, int(r.b)) for r in rows] == [("x", 2), ("y", 2)]
    drop_table(spark, "typed_for_test")
    create_table(spark, "typed_for_test", "a VARCHAR(5), b DECIMAL(18,0)", f"{folder}/t2")
    assert spark.table("typed_for_test").count() == 0
    drop_table(spark, "typed_for_test")


def test_staged_vaccinations_twice_gives_same_rows(spark):
    folder = _folder(spark, "staged")
    cases, vacc = cases_df(spark), vacc_df(spark)
    first = _rows(vaccination.stage_vaccinations(spark, cases, vacc, folder, "India"))
    second = vaccination.stage_vaccinations(spark, cases, vacc, folder, "India")
    assert _rows(second) == first and len(first) == 4
    assert dict(second.dtypes)["population"] == "decimal(18,0)"
    assert dict(second.dtypes)["date"] == "timestamp_ntz"
    pct = _rows(vaccination.vaccination_percentage(cases, vacc, "India"))
    assert [r[-1] for r in first] == [r[-1] for r in pct]


def test_vaccination_view_follows_source_tables(spark):
    cases_df(spark).createOrReplaceTempView("case_reports")
    vacc_df(spark).createOrReplaceTempView("vaccination_reports")
    view = vaccination.publish_vaccination_view(spark, "India")
    assert view.count() == 4
    vaccination.publish_vaccination_view(spark, "India")
    vacc_df(spark, vacc_df(spark).collect()[:3]).createOrReplaceTempView("vaccination_reports")
    rows = spark.table(vaccination.VIEW_NAME).collect()
    assert [(r.location, r.total_vaccination_rundown) for r in rows] == [("India", 10)]
    assert rows[0].total_vaccinations == 11


def test_catalog_view_shows_later_loads_to_other_sessions(spark):
    cases, doses = cases_df(spark), vacc_df(spark)
    expected = _rows(spark.sql("SELECT 1 WHERE false"))
    for split in (3, 0, len(VACC_ROWS)):
        vaccination_catalog.create_catalog(spark, _folder(spark, "catalog"), "India")
        vaccination_catalog.load_cases(cases)
        vaccination_catalog.load_doses(vacc_df(spark, VACC_ROWS[:split]))
        other = spark.newSession()
        early = vaccination_catalog.read_catalog_view(other).count()
        vaccination_catalog.load_doses(vacc_df(spark, VACC_ROWS[split:]))
        rows = _rows(vaccination_catalog.read_catalog_view(other))
        assert len(rows) == 4 and early == {3: 1, 0: 0}.get(split, 4)
        assert rows == _rows(vaccination_catalog.read_catalog_view(spark.newSession()))
        expected = expected or rows
        assert rows == expected
    cases.createOrReplaceTempView("case_reports")
    doses.createOrReplaceTempView("vaccination_reports")
    assert expected == _rows(vaccination.publish_vaccination_view(spark, "India"))


def test_merge_equals_clean_whatever_the_split_and_restart(spark):
    lines = retail_df(spark)
    expected = _rows(retail.clean_lines(lines))
    rows = RETAIL_ROWS
    splits = [
        [rows[8:], rows[:8]],
        [rows[i::3] for i in range(3)],
        [[r] for r in reversed(rows)],
    ]
    for split, every in zip(splits, (None, 2, 3)):
        table = CleanLinesTable(spark, _folder(spark, "merge"), compact_every=every)
        for n, part in enumerate(split):
            table.merge(f"b{n}", retail_df(spark, part))
            # A replayed batch is skipped.
            assert not table.merge(f"b{n}", retail_df(spark, part))
        assert _rows(table.current()) == expected


def test_merge_restart_after_unfinished_version(spark):
    folder = _folder(spark, "merge-stop")
    table = CleanLinesTable(spark, folder)
    table.merge("b0", retail_df(spark, RETAIL_ROWS[:6]))
    # A stopped run wrote segment 2 but never recorded it; readers ignore it and
    # the next merge uses a new segment.
    retail.clean_lines(retail_df(spark, RETAIL_ROWS[:3])).drop("dup_value").write.parquet(
        f"{folder}/segments/batch_id=2")
    again = CleanLinesTable(spark, folder)
    assert [r.batch_id for r in again.ledger().collect()] == ["b0"]
    assert _rows(again.current()) == _rows(retail.clean_lines(retail_df(spark, RETAIL_ROWS[:6])))
    again.merge("b1", retail_df(spark, RETAIL_ROWS[6:]))
    assert _rows(again.current()) == _rows(retail.clean_lines(retail_df(spark)))


def test_csv_ingest_round_trip_and_quarantine(spark, tmp_path):
    # Invented export rows; the last three do not parse.
    text = "\n".join([
        "invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country",
        'A1,S1,"mug, large ""blue""",2,2011-01-01 10:00:00,1.5,7,UK',
        "A2,S2, padded text ,3,2011-01-02 11:30:00,2.25,,Ísland",
        "A3,S3,,1,,0.5,8,FR",
        "A4,S4,bad qty,two,2011-01-02 11:30:00,2.25,9,UK",
        "A5,S5,bad date,1,02/01/2011,2.25,9,UK",
        "A6,S6,too few,1",
    ]) + "\n"
    src = tmp_path / "export.csv"
    src.write_text(text, encoding="utf-8")
    table, quarantine = csv_source.ingest_csv(spark, str(src), _folder(spark, "csv"))
    got = sorted(table.collect())
    assert [r.invoice_no for r in got] == ["A1", "A2", "A3"]
    assert got[0].description == 'mug, large "blue"'
    assert got[1].description == " padded text " and got[1].customer_id is None
    assert got[1].country == "Ísland" and got[0].invoice_date == dt.datetime(2011, 1, 1, 10)
    assert got[2].description is None and got[2].invoice_date is None
    bad = sorted(r.raw_line for r in quarantine.collect())
    assert bad == ["A4,S4,bad qty,two,2011-01-02 11:30:00,2.25,9,UK",
                   "A5,S5,bad date,1,02/01/2011,2.25,9,UK", "A6,S6,too few,1"]
