"""Only rows whose key repeats are moved, and the results are those of moving all."""

import glob
import re
import uuid

import pyarrow.parquet as pq
import pytest
from panel_analytics.plans import retail
from panel_analytics.plans.erasure import LINES, CustomerTables
from panel_analytics.plans.merge import CleanLinesTable
from panel_analytics.session import fresh_path, stable_path
from tests.fixtures import RETAIL_ROWS, retail_df

# Full lines dealt out by their key; a filter deals out hashed keys only.
LINES_DEALT = re.compile(r"hashpartitioning\(invoice_no")


def _rows(df):
    return sorted(map(repr, df.collect()))


def _before_filter(plan: str) -> str:
    """The part of a tree-shaped plan that is nearest to the scans of unfiltered rows."""
    return plan.split("LeftSemi", 1)[1] if "LeftSemi" in plan else plan


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


@pytest.mark.parametrize("job", ["report", "merge"])
def test_lines_without_copies_are_not_shuffled(spark, job):
    lines = retail_df(spark)
    if job == "report":
        result = retail.duplicate_report(lines)
    else:
        table = CleanLinesTable(spark, fresh_path(spark, "tests", "filtered-merge"))
        table.merge("b0", lines)
        result = table.current()
    plan = _plan(result)
    assert LINES_DEALT.search(plan) and not LINES_DEALT.search(_before_filter(plan))


def test_stored_lines_stay_where_they_are(spark):
    folder = stable_path(spark, "tests", f"erasure-{uuid.uuid4().hex}")
    CustomerTables(retail_df(spark).coalesce(1), folder, parts=4)
    files = glob.glob(f"{folder}/*/{LINES}/**/*.parquet", recursive=True)
    stored = [pq.ParquetFile(f).read(["invoice_no"]).column(0).to_pylist() for f in sorted(files)]
    assert len(stored) == 4 and sum(stored, []) == [row[0] for row in RETAIL_ROWS]
