"""Isotonic repair, retention forecast and return model against brute-force or held-out checks."""

import datetime as dt
import itertools
import uuid

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from panel_analytics.operators import pool_adjacent_violators
from panel_analytics.plans import cohorts, retail
from panel_analytics.plans.model import (
    customer_month_features, customer_return_scores, fit_return_model, labelled, score,
)
from panel_analytics.session import stable_path
from panel_analytics.sources.tables import invoice_lines


def brute_isotonic(y):
    """Max-min formula: fit_i = max over j <= i of min over k >= i of mean(y[j..k])."""
    n = len(y)
    return np.array([
        max(min(np.mean(y[j:k + 1]) for k in range(i, n)) for j in range(i + 1))
        for i in range(n)
    ])


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=12))
def test_pava_matches_brute_force(values):
    y = np.array(values, dtype=float)
    assert np.allclose(pool_adjacent_violators(y), brute_isotonic(y))


def brute_forecast(matrix: pd.DataFrame, last_month: pd.Timestamp) -> dict:
    """Chain-ladder forecast written out directly over the dense matrix."""
    obs = {}
    for _, r in matrix.iterrows():
        c = pd.Timestamp(r.cohort_date)
        for k in range(1, 14):
            seen = c + pd.DateOffset(months=k - 1) <= last_month
            obs[(c, k)] = int(r[f"period_{k}"]) if seen else None
    cohorts_ = sorted({c for c, _ in obs})
    factor = {}
    for k in range(1, 13):
        both = [c for c in cohorts_ if obs[(c, k + 1)] is not None]
        num = sum(obs[(c, k + 1)] for c in both)
        den = sum(obs[(c, k)] for c in both)
        factor[k + 1] = num / den if both and den else None
    out = {}
    for c in cohorts_:
        last = None
        for k in range(1, 14):
            if obs[(c, k)] is not None:
                last = float(obs[(c, k)])
                out[(c, k)] = last
            else:
                f = factor[k]
                last = None if (last is None or f is None) else last * f
                out[(c, k)] = last
    return out


def test_retention_forecast_matches_brute_force(spark, data_root):
    clean = retail.clean_facts(invoice_lines(spark, f"{data_root}/sf0.001"))
    membership = cohorts.cohort_membership(clean).cache()
    matrix = cohorts.retention_matrix(membership).where("cohort_date IS NOT NULL").toPandas()
    last = membership.selectExpr(
        "max(add_months(cohort_date, cast(cohort_index - 1 AS int))) AS m").collect()[0].m
    expected = brute_forecast(matrix, pd.Timestamp(last))
    got = cohorts.retention_forecast(membership).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(pd.Timestamp(r.cohort_date), r.period)]
        if e is None:
            assert r.forecast_customers is None
        else:
            assert abs(r.forecast_customers - e) <= 1e-9 * max(1.0, abs(e))
        assert r.is_forecast == (r.observed_customers is None)
    membership.unpersist()


def _auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_return_model_is_calibrated_on_held_out_months(spark, data_root):
    clean = retail.clean_facts(invoice_lines(spark, f"{data_root}/sf0.01"))
    feats = customer_month_features(clean).cache()
    last = feats.agg({"month": "max"}).collect()[0][0]
    rows = labelled(feats, last)
    cutoff = dt.date(last.year - 1, last.month, 1)
    train, test = rows.where(rows.month < cutoff), rows.where(rows.month >= cutoff)
    base_rate = train.agg({"label": "avg"}).collect()[0][0]
    scored = score(fit_return_model(train), test).select("label", "return_probability").toPandas()
    y, p = scored.label.to_numpy(), scored.return_probability.clip(1e-9, 1 - 1e-9).to_numpy()
    model_loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    base_loss = -np.mean(y * np.log(base_rate) + (1 - y) * np.log(1 - base_rate))
    # Returns in these tables barely depend on history, so the bar is the base rate.
    assert model_loss <= base_loss * 1.02, (model_loss, base_loss)
    assert abs(p.mean() - y.mean()) < 0.05
    feats.unpersist()


def test_return_model_separates_loyal_from_lapsing_customers(spark):
    from tests.fixtures import retail_df

    # Invented history: even customers buy every month, odd ones every fifth month.
    rows = []
    for c in range(60):
        for m in range(24):
            if c % 2 == 0 or m % 5 == 0:
                when = dt.datetime(2020 + m // 12, m % 12 + 1, 3, 10)
                rows.append((f"I{c}-{m}", "S1", "mug", 1, when, 2.0, c, "UK"))
    feats = customer_month_features(retail.clean_facts(retail_df(spark, rows))).cache()
    last = feats.agg({"month": "max"}).collect()[0][0]
    rows_ = labelled(feats, last)
    train = rows_.where(rows_.customer_id < 40)
    test = rows_.where(rows_.customer_id >= 40)
    scored = score(fit_return_model(train), test).select("label", "return_probability").toPandas()
    assert _auc(scored.label.tolist(), scored.return_probability.tolist()) > 0.9
    feats.unpersist()


def test_everybody_is_scored_for_the_months_to_come(spark):
    from tests.fixtures import retail_df

    def scores(rows):
        folder = stable_path(spark, "tests", f"returns-{uuid.uuid4().hex}")
        return {r.customer_id: r for r in customer_return_scores(retail_df(spark, rows), folder).collect()}

    # Invented history: customer 0 never stops buying, the others stop after a month each.
    def line(c, m):
        return (f"I{c}-{m}", "S1", "mug", 1, dt.datetime(2020 + m // 12, m % 12 + 1, 3, 10), 2.0, c, "UK")

    rows = [line(0, m) for m in range(20)] + [line(c, c) for c in range(1, 15)]
    got = scores(rows)
    assert set(got) == set(range(15))
    assert {r.tenure_months + r.cohort_date.month + 12 * r.cohort_date.year for r in got.values()} == {
        8 + 12 * 2021}
    assert got[3].months_since_purchase == 16 and got[0].months_since_purchase == 0
    assert got[0].return_probability > max(r.return_probability for c, r in got.items() if c)

    short = scores([line(c, c % 2) for c in range(4)])
    assert {r.return_probability for r in short.values()} == {None} and len(short) == 4
    assert scores([]) == {}
