"""Recommendations, stock forecasts and daily series against plain Python."""

import datetime as dt
import random
import uuid
from collections import defaultdict

import numpy as np
import pytest

from panel_analytics.operators import pool_adjacent_violators
from panel_analytics.plans import demand, queries, retail
from panel_analytics.sources.tables import invoice_lines
from tests.fixtures import retail_df, ts


def plain_recommendations(pairs, picks):
    buyers, own = defaultdict(set), defaultdict(set)
    for customer, code in pairs:
        buyers[code].add(customer)
        own[customer].add(code)
    similar = defaultdict(dict)
    for a in buyers:
        for b in buyers:
            both = len(buyers[a] & buyers[b])
            if a != b and both >= 5:
                similar[a][b] = both / len(buyers[a] | buyers[b])
    out = {}
    for customer, codes in own.items():
        best = {}
        for code in sorted(codes):
            for other, score in similar[code].items():
                if other not in codes and score > best.get(other, (0, ""))[0]:
                    best[other] = (score, code)
        ranked = sorted(best.items(), key=lambda x: (-x[1][0], x[0]))[:picks]
        for i, (other, (score, code)) in enumerate(ranked, 1):
            out[customer, i] = (other, score, code)
    return out


def _recommended(df):
    return {(r.customer_id, r.position): (r.stock_code, r.score, r.because_of) for r in df.collect()}


def plain_rule(clean):
    """Per code: units by week, and what sufficed in nine of ten weeks before the four past ones."""
    units = defaultdict(lambda: defaultdict(int))
    for r in clean.where("invoice_date IS NOT NULL").collect():
        day = r.invoice_date.date()
        units[r.stock_code][day - dt.timedelta(day.weekday())] += r.quantity
    weeks = [w for per_code in units.values() for w in per_code]
    first, current = min(weeks), max(weeks)
    count = (current - first).days // 7 - 4
    rule = {}
    for code, sold in units.items():
        earlier = [sold.get(first + dt.timedelta(7 * i), 0) for i in range(count)]
        enough = [n for n in {0, *earlier} if 10 * sum(e <= n for e in earlier) >= 9 * count]
        rule[code] = min(enough)
    return units, rule, current


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecasts_cost_no_more_than_the_plain_rule(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    units, rule, current = plain_rule(retail.clean_facts(invoice_lines(spark, base)))
    rows = queries.retail_stock_forecast(spark, base).collect()
    assert {(r.stock_code, (r.week_start - current).days // 7) for r in rows} == {
        (code, week) for code in units for week in range(-4, 4)}
    assert len(rows) == 8 * len(units)
    cost = plain = 0
    for r in rows:
        assert r.units_needed >= 0
        if r.week_start >= current:
            assert r.units is None
            continue
        assert r.units == units[r.stock_code].get(r.week_start, 0)
        for needed, add in ((r.units_needed, 0), (rule[r.stock_code], 1)):
            loss = max(0.9 * (r.units - needed), 0.1 * (needed - r.units))
            cost, plain = (cost, plain + loss) if add else (cost + loss, plain)
    assert cost <= 1.05 * plain


def test_forecast_of_a_short_history(spark):
    rows = [("1", "A", "x", 7, ts("2022-01-05"), 1.0, 1, "UK"), ("2", "B", "x", 7, None, 1.0, 1, "UK")]
    got = demand.stock_forecast(demand.weekly_units(retail_df(spark, rows))).collect()
    assert [(r.stock_code, r.units, r.units_needed) for r in got] == [("A", 0, 0.0)] * 4 + [("A", None, 0.0)] * 4
    assert demand.stock_forecast(demand.weekly_units(retail_df(spark, []))).count() == 0


def plain_series(rows):
    best = defaultdict(dict)
    for r in rows:
        for measure, value in (("cases", r.total_cases), ("deaths", r.total_deaths)):
            if value is not None:
                days = best[r.location, measure]
                days[r.date] = max(value, days.get(r.date, value))
    out = {}
    for (location, measure), days in best.items():
        dates = sorted(days)
        fitted = pool_adjacent_violators(np.array([days[d] for d in dates]))
        at = [d.toordinal() for d in dates]
        span = range(at[0], at[-1] + 1)
        totals = np.interp(span, at, fitted)
        for i, day in enumerate(span):
            date = dt.date.fromordinal(day)
            new = None if i == 0 else totals[i] - totals[i - 1]
            out[location, measure, date] = (days.get(date), totals[i], new)
    return out
