"""Cleaning, audit and retention matrix against a plain-Python version on random small inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panel_analytics.plans import cohorts, retail
from tests.fixtures import retail_df

DATES = [None, dt.datetime(2010, 12, 31, 23, 59), dt.datetime(2011, 1, 1, 0, 0),
         dt.datetime(2011, 1, 15, 8, 0), dt.datetime(2011, 3, 2, 9, 30),
         dt.datetime(2012, 1, 1, 0, 0), dt.datetime(2012, 2, 29, 12, 0)]

line = st.tuples(
    st.sampled_from(["A1", "A2", "a1", "C3"]),
    st.sampled_from(["S1", "s1", "S2 "]),
    st.sampled_from([None, "mug", "Mug", "pen"]),
    st.sampled_from([-1, 0, 1, 2]),
    st.sampled_from(DATES),
    st.sampled_from([0.0, 1.5, 2.0, -1.0]),
    st.sampled_from([None, 1, 2, 3]),
    st.sampled_from(["UK", "FR", "Ísland"]),
)


def _order_key(r):
    return [(v is not None, v) for v in (r[4], r[6], r[5], r[2], r[7])]


def _whole_row(r):
    return [(v is not None, v) for v in r]


def py_clean(rows):
    valid = [r for r in rows if r[6] is not None and r[3] > 0 and r[5] > 0]
    groups = {}
    for r in valid:
        groups.setdefault((r[0], r[1], r[3]), []).append(r)
    return [min(g, key=_order_key) for g in groups.values()], len(valid)


def py_matrix(clean):
    first = {}
    for r in clean:
        if r[4] is not None:
            first[r[6]] = min(first.get(r[6], r[4]), r[4])
    members = set()
    for r in clean:
        c = first.get(r[6])
        cohort = None if c is None else dt.date(c.year, c.month, 1)
        idx = None if (c is None or r[4] is None) else \
            12 * (r[4].year - c.year) + (r[4].month - c.month) + 1
        members.add((r[6], cohort, idx))
    out = {}
    for _, cohort, idx in members:
        row = out.setdefault(cohort, [0] * 13)
        if idx is not None and 1 <= idx <= 13:
            row[idx - 1] += 1
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line, max_size=25))
def test_cleaning_and_matrix_match_plain_python(spark, rows):
    df = retail_df(spark, rows)
    clean, valid = py_clean(rows)
    got = sorted((tuple(r)[:8] for r in retail.clean_lines(df).collect()), key=_whole_row)
    assert got == sorted(clean, key=_whole_row)
    audit = retail.cleaning_audit(df).collect()[0]
    nulls = sum(1 for r in rows if r[6] is None)
    assert (audit.total_rows, audit.null_customer_rows, audit.valid_rows, audit.clean_rows) == (
        len(rows), nulls, valid, len(clean))
    matrix = cohorts.retention_matrix(cohorts.cohort_membership(
        retail.clean_facts(df, with_price=False))).collect()
    assert {r.cohort_date: [r[f"period_{k}"] for k in range(1, 14)] for r in matrix} == \
        py_matrix(clean)
