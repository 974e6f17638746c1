"""How many units of each product will suffice in a week.

The forecast of a product is a number of units that sufficed in nine of ten of
its earlier weeks, weeks without sales included. How many earlier weeks to look
at is decided by the data: every choice forecasts past weeks from the weeks
before them, and the one that would have cost least over all products is used.
A product's history is one number per week with sales, bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of weeks in which the forecast units should suffice, in tenths.
SUFFICES = 9
#: Weeks in a forecast, and forecasts of past weeks that a choice is judged by.
HORIZON = 4
TRIALS = 6
#: Earlier weeks to look at; the first choice, all of them, is kept unless another
#: would have cost at least this share less.
LOOKBACKS = (1 << 20, 52, 26)
WORTH_CHANGING = 0.03

#: A Monday; weeks are counted from it.
MONDAY = "1970-01-05"


def weekly_units(clean: DataFrame) -> DataFrame:
    """For each stock code its weeks with sales: an array of (week, units), weeks as numbers."""
    week = F.floor(F.date_diff(F.col("invoice_date").cast("date"), F.lit(MONDAY).cast("date")) / 7)
    return (
        clean.where(F.col("invoice_date").isNotNull())
        .groupBy("stock_code", week.cast("int").alias("week"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy("stock_code")
        .agg(F.collect_list(F.struct("week", "units")).alias("sales"))
    )


def units_needed(first: int, origin: Column, lookback: int) -> Column:
    """The smallest number that sufficed in nine of ten weeks before ``origin``, from ``first`` on."""
    since = F.greatest(F.lit(first), origin - lookback)
    short = F.greatest(F.lit(0), F.floor((origin - since) * (10 - SUFFICES) / 10)).cast("int")
    seen = F.filter("sales", lambda s: (s["week"] >= since) & (s["week"] < origin))
    largest = F.sort_array(F.transform(seen, lambda s: s["units"]), asc=False)
    return F.coalesce(F.get(largest, short), F.lit(0)).cast("double")


def units_in(week: Column) -> Column:
    sold = F.filter("sales", lambda s: s["week"] == week)
    return F.coalesce(F.get(sold, F.lit(0))["units"], F.lit(0))


def loss(units: Column, needed: Column) -> Column:
    """What a forecast costs: 0.9 per unit short, 0.1 per unit too many."""
    share = SUFFICES / 10
    return F.greatest((units - needed) * share, (needed - units) * (1 - share))


def best_lookback(sales: DataFrame, first: int, origins: list[int]) -> dict[int, int]:
    """For each origin the lookback that forecast the weeks before it best."""
    tried = {o - HORIZON * t for o in origins for t in range(1, TRIALS + 1)}
    tried = sorted(o for o in tried if o > first)
    if not tried:
        return dict.fromkeys(origins, LOOKBACKS[0])
    week = F.col("origin")
    trials = sales.select("sales", F.explode(F.lit(tried)).alias("origin")).select(
        "origin",
        F.explode(F.array(*[units_in(week + k) for k in range(HORIZON)])).alias("units"),
        *[units_needed(first, week, n).alias(f"last_{n}") for n in LOOKBACKS],
    )
    sums = trials.groupBy("origin").agg(
        *[F.sum(loss(F.col("units"), F.col(f"last_{n}"))).alias(f"last_{n}") for n in LOOKBACKS]
    )
    costs = sums.collect()
    chosen = {}
    for origin in origins:
        judged = [c for c in costs if origin - HORIZON * TRIALS <= c["origin"] < origin]
        total = {n: sum(c[f"last_{n}"] for c in judged) for n in LOOKBACKS}
        best = min(LOOKBACKS, key=total.get)
        worth = total[best] < total[LOOKBACKS[0]] * (1 - WORTH_CHANGING)
        chosen[origin] = best if worth else LOOKBACKS[0]
    return chosen


def stock_forecast(sales: DataFrame) -> DataFrame:
    """Units needed per stock code from four weeks before the latest one to three after it.

    ``sales`` comes from :func:`weekly_units`. The four past weeks are forecast from
    the weeks before all four and stand beside the units sold in them, as a test of
    the forecast; ``units`` is NULL from the current week on.
    """
    weeks = F.transform("sales", lambda s: s["week"])
    first, current = sales.agg(F.min(F.array_min(weeks)), F.max(F.array_max(weeks))).first()
    if current is None:
        first = current = 0
    past = current - HORIZON
    lookback = best_lookback(sales, first, [past, current])
    needed = {o: units_needed(first, F.lit(o), lookback[o]) for o in (past, current)}
    rows = F.array(*[
        F.struct(
            F.date_add(F.lit(MONDAY).cast("date"), 7 * week).alias("week_start"),
            (units_in(F.lit(week)) if week < current else F.lit(None)).cast("long").alias("units"),
            F.col("past" if week < current else "coming").alias("units_needed"),
        )
        for week in range(past, current + HORIZON)
    ])
    return sales.select(
        "stock_code", "sales", needed[past].alias("past"), needed[current].alias("coming")
    ).select("stock_code", F.inline(rows))
