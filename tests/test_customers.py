"""Net sales, frequent baskets and customer scores against plain Python and SQL."""

import random
import uuid
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from panel_analytics.operators import order_statistics
from panel_analytics.plans import queries
from panel_analytics.session import stable_path
from tests.compare import assert_matches


def _folder(spark, name):
    return stable_path(spark, "tests", f"{name}-{uuid.uuid4().hex}")


def plain_net_sales(lines, clean):
    """Takes every cancellation back one unit range at a time, latest purchase first."""
    counted = {}
    for x in sorted(
        (x for x in lines if x.invoice_no.startswith("C") and x.quantity < 0
         and x.customer_id is not None and x.invoice_date is not None),
        key=lambda x: (x.invoice_date, x.customer_id),
    ):
        counted.setdefault((x.invoice_no, x.stock_code, x.quantity), x)
    left = {(x.invoice_no, x.stock_code, x.quantity): x.quantity for x in clean}
    bought = defaultdict(list)
    for x in clean:
        if x.invoice_date is not None:
            bought[x.customer_id, x.stock_code].append(x)
    for own in bought.values():
        own.sort(key=lambda x: (x.invoice_date, x.invoice_no, x.quantity), reverse=True)
    unmatched = {}
    for key, x in sorted(counted.items(), key=lambda i: (i[1].invoice_date, i[1].invoice_no, i[1].quantity)):
        units = -x.quantity
        for sale in bought[x.customer_id, x.stock_code]:
            if sale.invoice_date <= x.invoice_date:
                at = (sale.invoice_no, sale.stock_code, sale.quantity)
                taken = min(units, left[at])
                left[at] -= taken
                units -= taken
        if units:
            unmatched[key] = units
    return left, unmatched, sum(-x.quantity for x in counted.values())


def plain_baskets(pairs, share):
    baskets = defaultdict(set)
    for invoice, code in pairs:
        baskets[invoice].add(code)
    counts = Counter()
    level = {(c,) for b in baskets.values() for c in b}
    while level:
        found = Counter()
        for b in baskets.values():
            found.update(s for s in level if b.issuperset(s))
        kept = {s: n for s, n in found.items() if n >= share * len(baskets)}
        counts.update(kept)
        level = {tuple(sorted({*a, *b})) for a, b in combinations(kept, 2) if len({*a, *b}) == len(a) + 1}
    return {s: n for s, n in counts.items() if len(s) > 1}, counts, len(baskets)


def test_order_statistics_with_ties(spark):
    r = random.Random(5)
    values = [r.choice([r.random(), 0.5, 7.0]) for _ in range(3000)]
    ranks = [1, 600, 1200, 1500, 2999, 3000]
    got = order_statistics(spark.createDataFrame([(v,) for v in values], "v double"), "v", ranks)
    assert got == [sorted(values)[k - 1] for k in ranks]
