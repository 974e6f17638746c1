"""Erased customers leave every table and file, and what they had displaced comes back."""

import glob
import uuid

import pyarrow.parquet as pq
import pytest

from panel_analytics.plans import cohorts, retail
from panel_analytics.plans.erasure import CLEAN, LINES, MATRIX, MEMBERSHIP, CustomerTables
from panel_analytics.session import stable_path
from panel_analytics.sources.tables import invoice_lines
from tests.fixtures import RETAIL_ROWS, retail_df, ts

# Made-up lines: customer 5's copy of A2 is older than customer 1's and hides it.
ROWS = [*RETAIL_ROWS, ("A2", "S1", "mug", 1, ts("2010-06-01 00:00:00"), 1.5, 5, "UK")]


def _rows(df):
    return sorted(map(repr, df.collect()))


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "customer_id long")


def _folder(spark):
    return stable_path(spark, "tests", f"erasure-{uuid.uuid4().hex}")


def check(tables, lines, gone):
    """Every table equals the one made from lines that never held ``gone``."""
    left = lines.where(lines.customer_id.isNull() | ~lines.customer_id.isin(gone))
    clean = retail.clean_lines(left)
    membership = cohorts.cohort_membership(clean)
    expected = {LINES: left, CLEAN: clean, MEMBERSHIP: membership,
                MATRIX: cohorts.retention_matrix(membership)}
    for name, df in expected.items():
        assert _rows(tables.table(name)) == _rows(df), name


@pytest.mark.parametrize("steps", [[[1, 5]], [[5], [1]], [[1, 5], [5, 1, 1]], [[99, None]], [[1, 2, 3, 4, 5]]])
def test_any_order_of_erasures_gives_the_same_tables(spark, steps):
    lines, folder = retail_df(spark, ROWS), _folder(spark)
    tables = CustomerTables(lines, folder, parts=3)
    check(tables, lines, [-1])
    for ids in steps:
        tables.erase(_ids(spark, *ids))
    gone = {i for ids in steps for i in ids if i is not None}
    check(tables, lines, list(gone))
    for file in glob.glob(f"{folder}/**/*.parquet", recursive=True):
        table = pq.ParquetFile(file).read().to_pydict()
        held = table.get("customer_id", []) + table.get("customer_number", [])
        assert not gone.intersection(held), file


def test_a_hidden_line_comes_back(spark):
    tables = CustomerTables(retail_df(spark, ROWS), _folder(spark), parts=3)
    assert [r.customer_id for r in tables.table(CLEAN).where("invoice_no = 'A2'").collect()] == [5]
    tables.erase(_ids(spark, 5))
    assert [r.customer_id for r in tables.table(CLEAN).where("invoice_no = 'A2'").collect()] == [1]


def test_erasure_from_the_tables_and_from_nothing(spark, data_root):
    lines = invoice_lines(spark, f"{data_root}/sf0.001")
    gone = [r[0] for r in lines.select("customer_id").where("customer_id % 10 = 3").distinct().collect()]
    tables = CustomerTables(lines, _folder(spark), parts=4)
    tables.erase(_ids(spark, *gone))
    check(tables, lines, gone)
    empty = CustomerTables(retail_df(spark, []), _folder(spark))
    empty.erase(_ids(spark, 1))
    assert empty.table(CLEAN).count() == empty.table(MATRIX).count() == 0
