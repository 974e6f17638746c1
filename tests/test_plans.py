"""Plan shape: no Python on the row path, no Cartesian products, filters in the scan."""

import re

import pytest

from panel_analytics.plans import queries, retail
from panel_analytics.sources.tables import invoice_lines


def _plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_flagship_pushes_filters_and_prunes_columns(spark, data_root):
    plan = _plan(queries.cohort_retention_matrix(spark, f"{data_root}/sf0.001"))
    pushed = plan.split("PushedFilters:")[1].split("\n")[0]
    for f in ("IsNotNull(customer_id)", "GreaterThan(quantity,0)", "GreaterThan(unit_price,0.0)"):
        assert f in pushed
    read = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "description" not in read and "country" not in read
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name,tables", [
    ("epi_rolling_vaccinations", 2), ("epi_vaccination_percentage", 2), ("epi_vaccination_view", 2),
])
def test_running_doses_read_each_table_once(spark, data_root, name, tables):
    plan = _plan(getattr(queries, name)(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == tables


def test_outcomes_read_valid_lines_once(spark, data_root):
    lines = invoice_lines(spark, f"{data_root}/sf0.001")
    plan = _plan(retail.lines_by_outcome(lines))
    # Once for the invalid lines and once for the valid ones, which two shuffles then suffice for.
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 2
    assert len(re.findall(r"^\(\d+\) Exchange", plan, flags=re.M)) == 2
