"""Laws the results must obey on the shared tables, and the approximate queries' error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from panel_analytics.plans import cohorts, queries, retail
from panel_analytics.sources.tables import invoice_lines

FOLDERS = ["sf0.01", "odd"]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(v is not None, v) for v in t])


@pytest.mark.parametrize("folder", FOLDERS)
def test_cleaning_laws(spark, data_root, folder):
    lines = invoice_lines(spark, f"{data_root}/{folder}")
    clean = retail.clean_lines(lines)
    audit = retail.cleaning_audit(lines).collect()[0]
    assert audit.total_rows == audit.null_customer_rows + audit.with_customer_rows
    assert audit.clean_rows == clean.count()
    assert clean.groupBy(*retail.DUPLICATE_KEY).count().where("count > 1").count() == 0
    again = retail.clean_lines(clean.drop("dup_value"))
    assert again.exceptAll(clean).count() == 0 and clean.exceptAll(again).count() == 0
    dup = retail.duplicate_report(lines).agg(F.sum("extra_rows")).collect()[0][0] or 0
    assert dup == audit.duplicate_rows
    reasons = {r.reason: r["count"] for r in
               retail.rejected_lines(lines).groupBy("reason").count().collect()}
    assert reasons.get("null_customer", 0) == audit.null_customer_rows
    assert reasons.get("duplicate", 0) == audit.duplicate_rows
    assert sum(reasons.values()) + audit.clean_rows == audit.total_rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_retention_matrix_laws(spark, data_root, folder):
    lines = invoice_lines(spark, f"{data_root}/{folder}")
    facts = retail.clean_facts(lines)
    matrix = cohorts.retention_matrix(cohorts.cohort_membership(facts)).collect()
    dated = facts.where("invoice_date IS NOT NULL").select("customer_id").distinct().count()
    assert sum(r.period_1 for r in matrix) == dated
    for r in matrix:
        assert all(r[f"period_{k}"] <= r.period_1 for k in range(2, 14)) or r.cohort_date is None
    by_country = cohorts.retention_by_country(retail.clean_lines(lines))
    summed = by_country.groupBy("cohort_date").agg(
        *[F.sum(f"period_{k}").alias(f"period_{k}") for k in range(1, 14)])
    assert _rows(summed) == _rows(spark.createDataFrame(matrix))


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_counts_within_bounds(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    exact = {r.cohort_date: r for r in queries.cohort_retention_matrix(spark, base).collect()}
    approx = {r.cohort_date: r for r in
              queries.approx_cohort_membership_counts(spark, base).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        for k in range(1, 14):
            x, a = e[f"period_{k}"], approx[c][f"period_{k}"]
            assert (a == 0) if x == 0 else abs(a - x) <= max(0.05 * x, 2)
    monthly = {r.month: r.active_customers
               for r in queries.retail_monthly_summary(spark, base).collect()}
    est = {r.month: r.active_customers
           for r in queries.approx_monthly_active_customers(spark, base).collect()}
    assert set(monthly) == set(est)
    assert all(abs(est[m] - x) <= max(0.05 * x, 2) for m, x in monthly.items())


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _rank_ok(values, q, got, slack):
    # Sums of doubles may differ in the last bits with summation order.
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if _close(v, got)]
    return any(abs(r - q * n) <= slack * n + 1 for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_spend_quantiles_within_rank_bounds(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    spend = [r.revenue for r in queries.retail_customer_summary(spark, base).collect()]
    row = queries.approx_customer_spend_quantiles(spark, base).collect()[0]
    assert row.customers == len(spend) and _close(row.max_revenue, max(spend))
    for q, got in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        assert _rank_ok(spend, q, got, 0.005)


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, data_root):
    base = f"{data_root}/sf0.01"
    lines = invoice_lines(spark, base)
    first = _rows(cohorts.retention_matrix(cohorts.cohort_membership(retail.clean_facts(lines))))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        shuffled = lines.repartition(7, "country").sortWithinPartitions(F.rand(3))
        again = _rows(cohorts.retention_matrix(
            cohorts.cohort_membership(retail.clean_facts(shuffled))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert first == again


@pytest.mark.parametrize("folder", FOLDERS)
def test_growth_accounting_identity(spark, data_root, folder):
    rows = sorted(queries.retail_growth_accounting(spark, f"{data_root}/{folder}").collect())
    assert rows and rows[0].active_customers == rows[0].new_customers
    for before, now in zip(rows, rows[1:]):
        assert now.active_customers == now.new_customers + now.retained_customers \
            + now.resurrected_customers
        assert now.active_customers == before.active_customers - now.churned_customers \
            + now.new_customers + now.resurrected_customers


@pytest.mark.parametrize("folder", FOLDERS)
def test_rolling_active_customers_within_bounds(spark, data_root, folder):
    import datetime as dt

    base = f"{data_root}/{folder}"
    facts = retail.clean_facts(invoice_lines(spark, base), with_price=False).where(
        "invoice_date IS NOT NULL").select(
        "customer_id", F.trunc(F.col("invoice_date").cast("date"), "month").alias("m")
    ).distinct().collect()
    by_month = {}
    for r in facts:
        by_month.setdefault(r.m, set()).add(r.customer_id)

    def back(m, k):
        y, mo = divmod(m.year * 12 + m.month - 1 - k, 12)
        return dt.date(y, mo + 1, 1)

    got = {r.month: r.active_customers_3m
           for r in queries.approx_rolling_active_customers(spark, base).collect()}
    assert set(got) == set(by_month)
    for m, est in got.items():
        exact = len(set().union(*[by_month.get(back(m, k), set()) for k in range(3)]))
        assert abs(est - exact) <= max(0.05 * exact, 2), (m, est, exact)
