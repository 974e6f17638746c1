"""Small hand-checked cases for the cleaning, cohort and epidemic rules."""

import datetime as dt

from panel_analytics.plans import cohorts, retail, vaccination
from tests.fixtures import cases_df, retail_df, vacc_df


def test_audit_counts(spark):
    row = retail.cleaning_audit(retail_df(spark)).collect()[0].asDict()
    assert row == {
        "total_rows": 16, "null_customer_rows": 1, "with_customer_rows": 15,
        "valid_rows": 12, "duplicate_rows": 3, "clean_rows": 9,
    }


def test_audit_on_empty_input_is_one_row_of_zeros(spark):
    row = retail.cleaning_audit(retail_df(spark, [])).collect()
    assert len(row) == 1 and set(row[0].asDict().values()) == {0}


def test_clean_keeps_cheapest_earliest_copy_and_exact_keys(spark):
    clean = retail.clean_lines(retail_df(spark))
    rows = {(r.invoice_no, r.stock_code, r.quantity): r for r in clean.collect()}
    assert len(rows) == 9
    assert rows[("A1", "S1", 2)].unit_price == 1.5
    assert ("A1", "S1", 3) in rows
    assert rows[("B1", "S1", 1)].invoice_date == dt.datetime(2010, 12, 1, 10)
    assert ("b1", "s1", 1) in rows
    assert {r.dup_value for r in clean.collect()} == {1}


def test_clean_facts_equal_projection_of_clean(spark):
    df = retail_df(spark)
    full = retail.clean_lines(df).select(*retail.FACT_COLUMNS)
    assert sorted(full.collect()) == sorted(retail.clean_facts(df).collect())
    narrow = retail.clean_lines(df).select(*retail.DUPLICATE_KEY, "invoice_date", "customer_id")
    assert sorted(narrow.collect()) == sorted(retail.clean_facts(df, with_price=False).collect())


def test_rejected_reasons(spark):
    rejected = retail.rejected_lines(retail_df(spark)).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in rejected} == {
        "null_customer": 1, "bad_quantity": 2, "bad_price": 1, "duplicate": 3,
    }


def test_retention_matrix_periods(spark):
    membership = cohorts.cohort_membership(retail.clean_lines(retail_df(spark)))
    matrix = {r.cohort_date: r for r in cohorts.retention_matrix(membership).collect()}
    dec = matrix[dt.date(2010, 12, 1)]
    # Customer 1: Dec 2010, Jan 2011 (period 2), Dec 2011 (period 13); Jan 2012 is period 14.
    # Customer 2: Dec 2010 and Feb 2011 (the later B1 copy is a duplicate, b1 is not).
    assert [dec[f"period_{k}"] for k in range(1, 14)] == [2, 1, 1] + [0] * 9 + [1]
    feb = matrix[dt.date(2011, 2, 1)]
    assert feb.period_1 == 1 and sum(feb[f"period_{k}"] for k in range(2, 14)) == 0
    undated = matrix[None]
    assert all(undated[f"period_{k}"] == 0 for k in range(1, 14))


def test_retention_rate_is_null_without_period_one(spark):
    membership = cohorts.cohort_membership(retail.clean_lines(retail_df(spark)))
    rates = {r.cohort_date: r for r in cohorts.retention_rate(
        cohorts.retention_matrix(membership)).collect()}
    assert rates[dt.date(2010, 12, 1)].period_1 == 100.0
    assert rates[dt.date(2010, 12, 1)].period_2 == 50.0
    assert rates[None].period_1 is None


def test_cohort_activity_crosses_year_boundary(spark):
    act = cohorts.cohort_activity(retail.clean_lines(retail_df(spark)))
    row = [r for r in act.collect() if r.customer_id == 1 and (r.order_year, r.order_month) == (2011, 1)][0]
    assert (row.order_year_diff, row.order_month_diff, row.cohort_index) == (1, -11, 2)


def test_rolling_vaccinations_share_tied_dates_and_skip_single_doses(spark):
    rows = vaccination.vaccination_percentage(
        cases_df(spark), vacc_df(spark), "India").collect()
    got = [(r.location, r.date.day, r.new_vaccinations, r.total_vaccination_rolling,
            r.total_vaccination_percentage) for r in rows]
    # Rows of equal date are in no set order.
    assert got[:2] == [("INDIAN ISLES", 1, 5, 5, None), ("India", 3, 10, 10, 1.0)]
    assert sorted(got[2:]) == [
        ("India", 5, 1000000000, 3000000010, 300000001.0),
        ("India", 5, 2000000000, 3000000010, 300000001.0),
    ]


def test_dose_text_forms(spark):
    from panel_analytics.functions import dose_text_form, parse_doses

    texts = ["12", "12.9", " 12 ", "\t7.5", "", "  ", None, "n/a", "-3", "1e3", "12\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.t, r.form, r.doses) for r in df.select(
        "t", dose_text_form("t").alias("form"), parse_doses("t").alias("doses")).collect()]
    assert got == [
        ("12", "integer", 12), ("12.9", "decimal", 12), (" 12 ", "padded", 12),
        ("\t7.5", "padded", 7), ("", "blank", None), ("  ", "blank", None),
        (None, "null", None), ("n/a", "other", None), ("-3", "other", -3),
        ("1e3", "other", None), ("12\n", "other", 12),
    ]
