"""Monthly customer cohorts and the retention matrix.

A customer's cohort is the calendar month of their earliest dated clean line;
a line's period is the calendar-month distance from that month, counted from 1.

Plan shape: clean lines are first reduced to one row per (customer, order
month) by a map-side combinable aggregate, so a customer with millions of
lines contributes at most one row per month per map task to the shuffle. The
cohort month is then a window minimum over that small per-customer set, and the
matrix is one aggregation of conditional counts (no pivot, no join back).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panel_analytics.functions import month_index, month_start, ratio
from panel_analytics.operators import pivot_count, pivot_sum
from panel_analytics.plans.retail import CLEAN_LINES_SQL, DUPLICATE_KEY, revenue

PERIODS = list(range(1, 14))


def customer_months(clean: DataFrame, *aggs: Column) -> DataFrame:
    """One row per (customer_id, order_month) of clean lines, with its cohort and period.

    ``order_month`` is NULL for undated lines; ``cohort_date`` is the customer's
    earliest order month (NULL if none); ``cohort_index`` is the period.
    """
    pairs = clean.groupBy(
        "customer_id", month_start("invoice_date").alias("order_month")
    ).agg(*(aggs or [F.count(F.lit(1)).alias("lines")]))
    return with_cohort(pairs)


def with_cohort(pairs: DataFrame) -> DataFrame:
    """Adds cohort_date and cohort_index to unique (customer_id, order_month) rows."""
    per_customer = Window.partitionBy("customer_id")
    return pairs.withColumn(
        "cohort_date", F.min("order_month").over(per_customer)
    ).withColumn("cohort_index", month_index("cohort_date", "order_month"))


def assign_cohorts(clean: DataFrame) -> DataFrame:
    """Each customer's first purchase time among clean lines, with its year and month."""
    first = clean.groupBy("customer_id").agg(F.min("invoice_date").alias("first_purchase_date"))
    return first.select(
        "customer_id",
        "first_purchase_date",
        F.year("first_purchase_date").cast("bigint").alias("cohort_year"),
        F.month("first_purchase_date").cast("bigint").alias("cohort_month"),
    )


def cohort_activity(clean: DataFrame) -> DataFrame:
    """Every clean line tagged with its cohort month, its own month and its period.

    The per-customer first purchase comes from a map-side combined aggregate and
    is joined back on customer_id. Adaptive execution splits the partition of a
    customer that holds a large share of all lines.
    """
    cohorts = assign_cohorts(clean).select("customer_id", "cohort_year", "cohort_month")
    lines = clean.select("customer_id", "invoice_date", *DUPLICATE_KEY)
    tagged = lines.join(cohorts, "customer_id")
    order_year = F.year("invoice_date").cast("bigint")
    order_month = F.month("invoice_date").cast("bigint")
    year_diff = order_year - F.col("cohort_year")
    month_diff = order_month - F.col("cohort_month")
    return tagged.select(
        "customer_id",
        "cohort_year",
        "cohort_month",
        order_year.alias("order_year"),
        order_month.alias("order_month"),
        year_diff.alias("order_year_diff"),
        month_diff.alias("order_month_diff"),
        (year_diff * 12 + month_diff + 1).alias("cohort_index"),
    )


def cohort_membership(clean: DataFrame) -> DataFrame:
    """One row per customer and active period: (customer_number, cohort_date, cohort_index)."""
    return customer_months(clean).select(
        F.col("customer_id").alias("customer_number"), "cohort_date", "cohort_index"
    )


def retention_matrix(membership: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Active customers per cohort in periods 1..13; empty cells are 0, the NULL cohort has a row."""
    return pivot_count(membership, ["cohort_date"], "cohort_index", periods)


def retention_rate(matrix: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Each cell as a percentage of the cohort's period 1; NULL where period 1 is 0."""
    return matrix.select(
        "cohort_date",
        *[ratio(f"period_{k}", "period_1").alias(f"period_{k}") for k in periods],
    )


def revenue_matrix(clean: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Revenue per cohort and period 1..13; 0.0 where there is none."""
    months = customer_months(clean, F.sum(revenue()).alias("revenue"))
    return pivot_sum(months, ["cohort_date"], "cohort_index", periods, "revenue")


def lifetime_value(clean: DataFrame) -> DataFrame:
    """Cumulative revenue per starting customer for each monthly cohort and observed period.

    Every cohort has a row for each month from its own to the latest one in the
    data, with or without purchases. Undated lines are left out.
    """
    months = customer_months(
        clean.where(F.col("invoice_date").isNotNull()), F.sum(revenue()).alias("revenue")
    )
    cells = months.groupBy("cohort_date", "order_month").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("customers")
    )
    latest = months.agg(F.max("order_month")).scalar()
    grid = (
        cells.where(F.col("order_month") == F.col("cohort_date"))
        .select(
            "cohort_date",
            F.col("customers").alias("starting_customers"),
            F.explode(F.sequence("cohort_date", latest, F.expr("INTERVAL 1 MONTH"))).alias("order_month"),
        )
    )
    so_far = Window.partitionBy("cohort_date").orderBy("order_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        grid.join(cells.drop("customers"), ["cohort_date", "order_month"], "left")
        .withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
        .withColumn("cumulative_revenue", F.sum("revenue").over(so_far))
        .select(
            "cohort_date",
            month_index("cohort_date", "order_month").alias("period"),
            "starting_customers",
            "revenue",
            "cumulative_revenue",
            (F.col("cumulative_revenue") / F.col("starting_customers")).alias("lifetime_value"),
        )
    )


def return_curve(clean: DataFrame) -> DataFrame:
    """The share of customers who have bought again by each day after their first purchase.

    Customers who haven't come back yet count as long as they could be watched, up
    to the latest day in the data (a Kaplan-Meier estimate). Several purchases on the
    first day are no return. One row per number of days after which someone returned.
    """
    days = (
        clean.where(F.col("invoice_date").isNotNull())
        .select("customer_id", F.col("invoice_date").cast("date").alias("day"))
        .distinct()
    )
    in_order = Window.partitionBy("customer_id").orderBy("day")
    first_two = (
        days.withColumn("visit", F.row_number().over(in_order))
        .where(F.col("visit") <= 2)
        .groupBy("customer_id")
        .agg(F.min("day").alias("first"), F.max(F.when(F.col("visit") == 2, F.col("day"))).alias("second"))
    )
    end = F.coalesce("second", days.agg(F.max("day")).scalar())
    waits = first_two.groupBy(F.date_diff(end, "first").cast("long").alias("days")).agg(
        F.count(F.lit(1)).alias("customers"), F.count("second").alias("returned")
    )
    # One row per number of days, so these windows are as long as the calendar at most.
    longer = Window.orderBy(F.desc("days"))
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        waits.withColumn("at_risk", F.sum("customers").over(longer))
        .where(F.col("returned") > 0)
        .select(
            "days",
            "at_risk",
            "returned",
            (1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter)).alias("return_share"),
        )
    )


def retention_by_country(clean: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """The retention matrix split by each customer's country (its smallest country value)."""
    months = customer_months(clean, F.min("country").alias("country_in_month"))
    tagged = months.withColumn(
        "country", F.min("country_in_month").over(Window.partitionBy("customer_id"))
    )
    return pivot_count(tagged, ["country", "cohort_date"], "cohort_index", periods)


def approx_membership_counts(
    clean: DataFrame, periods: Sequence[int] = PERIODS, rsd: float = 0.01
) -> DataFrame:
    """The retention matrix with HyperLogLog++ estimates of distinct customers per cell.

    Customer-months are combined map-side and tagged with their cohort; each cell
    then merges fixed-size sketches instead of exact distinct sets, so memory per
    cohort stays constant however many customers it has. The set of cohorts is exact.
    """
    months = customer_months(clean)
    in_range = F.col("cohort_index").between(min(periods), max(periods))
    cells = months.groupBy(
        "cohort_date", F.when(in_range, F.col("cohort_index")).alias("period")
    ).agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    # One sketch per (cohort, period) cell; the pivot then runs over those few cells.
    return cells.groupBy("cohort_date").agg(
        *[
            F.coalesce(F.max(F.when(F.col("period") == F.lit(k), F.col("customers"))), F.lit(0))
            .cast("bigint")
            .alias(f"period_{k}")
            for k in periods
        ]
    )


def growth_accounting(clean: DataFrame) -> DataFrame:
    """Monthly growth accounting of active customers.

    For every calendar month from the first to the last active month:
    active_customers splits into new (first active month), retained (also
    active the month before) and resurrected (active again after a gap);
    churned counts customers active the month before but not this month.
    Law: active(m) = active(m - 1) - churned(m) + new(m) + resurrected(m).
    Customer-months are distinct pairs combined map-side; each customer's
    window holds at most one row per calendar month.
    """
    pairs = clean.where(F.col("invoice_date").isNotNull()).select(
        "customer_id", month_start("invoice_date").alias("month")
    ).distinct()
    w = Window.partitionBy("customer_id").orderBy("month")
    prev, nxt = F.lag("month").over(w), F.lead("month").over(w)
    tagged = pairs.select(
        "month",
        F.when(prev.isNull(), F.lit("new"))
        .when(prev == F.add_months("month", -1), F.lit("retained"))
        .otherwise(F.lit("resurrected"))
        .alias("status"),
        F.when(nxt.isNull() | (nxt > F.add_months("month", 1)), F.add_months("month", 1)).alias(
            "churn_month"
        ),
    )
    active = tagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("status") == "new").alias("new_customers"),
        F.count_if(F.col("status") == "retained").alias("retained_customers"),
        F.count_if(F.col("status") == "resurrected").alias("resurrected_customers"),
    )
    churned = tagged.where(F.col("churn_month").isNotNull()).groupBy(
        F.col("churn_month").alias("month")
    ).agg(F.count(F.lit(1)).alias("churned_customers"))
    # The span is one row per calendar month between the first and last active month.
    span = pairs.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    out = span.join(active, "month", "left").join(churned, "month", "left")
    counts = [
        "active_customers", "new_customers", "retained_customers",
        "resurrected_customers", "churned_customers",
    ]
    return out.select("month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in counts])


def cohort_period_cells(membership: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """One row per dated cohort and period: customers, period-1 customers and whether observed.

    A period is observed when its calendar month is not after the latest month
    with any activity. One aggregation reduces the membership to one row per
    cohort (a calendar month); everything after works on those rows.
    """
    lo, hi = min(periods), max(periods)
    dated = membership.where(F.col("cohort_date").isNotNull())
    month_seen = F.add_months("cohort_date", (F.col("cohort_index") - 1).cast("int"))
    per_cohort = dated.groupBy("cohort_date").agg(
        F.max(month_seen).alias("cohort_last"),
        *[F.count_if(F.col("cohort_index") == F.lit(k)).alias(f"n{k}") for k in periods],
    )
    per_cohort = per_cohort.withColumn(
        "last_month", F.max("cohort_last").over(Window.partitionBy())
    )
    cells = per_cohort.select(
        "cohort_date",
        "last_month",
        F.explode(
            F.arrays_zip(
                F.sequence(F.lit(lo).cast("long"), F.lit(hi).cast("long")).alias("period"),
                F.array(*[F.col(f"n{k}") for k in periods]).alias("customers"),
            )
        ).alias("cell"),
    ).select("cohort_date", "last_month", "cell.period", "cell.customers")
    cells = cells.withColumn(
        "observed",
        F.add_months("cohort_date", (F.col("period") - 1).cast("int")) <= F.col("last_month"),
    ).withColumn("observed_customers", F.when(F.col("observed"), F.col("customers")))
    return cells.withColumn("cohort_customers", F.first("customers").over(
        Window.partitionBy("cohort_date").orderBy("period")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)))


def average_retention(membership: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """The retention curve: per period, retained customers over starting customers of the
    cohorts that have observed that period, as a percentage (NULL when none started)."""
    cells = cohort_period_cells(membership, periods).where(F.col("observed"))
    per_period = cells.groupBy("period").agg(
        F.count(F.lit(1)).alias("cohorts"),
        F.sum("cohort_customers").alias("starting_customers"),
        F.sum("customers").alias("retained_customers"),
    )
    return per_period.withColumn(
        "retention_rate", ratio("retained_customers", "starting_customers")
    )


def retention_forecast(membership: DataFrame, periods: Sequence[int] = PERIODS) -> DataFrame:
    """Observed and forecast active customers per cohort and period.

    The last observed month is the latest month with any activity. For each step
    from period k to k + 1, a development factor is the ratio of summed period
    k + 1 counts to summed period k counts over the cohorts that have observed
    period k + 1 (chain ladder). A cohort's unobserved periods continue its last
    observed count multiplied by those factors. Output columns: cohort_date,
    period, observed_customers (NULL when not yet observed), forecast_customers,
    is_forecast.
    """
    cells = cohort_period_cells(membership, periods)
    by_cohort = Window.partitionBy("cohort_date").orderBy("period")
    nxt = F.lead("observed_customers").over(by_cohort)
    cells = cells.withColumn("next_customers", nxt)
    # Development factor into period k + 1, over the cohorts that have observed it.
    by_period = Window.partitionBy("period")
    seen_next = F.col("next_customers").isNotNull()
    factor_out = F.try_divide(
        F.sum(F.when(seen_next, F.col("next_customers"))).over(by_period).cast("double"),
        F.sum(F.when(seen_next, F.col("observed_customers"))).over(by_period),
    )
    cells = cells.withColumn("factor_out", factor_out)
    factor_in = F.lag("factor_out").over(by_cohort)
    step = F.when(F.col("observed"), F.lit(1.0)).otherwise(F.col("factor_in"))
    running = by_cohort.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (
        cells.withColumn("factor_in", factor_in)
        .withColumn(
            "growth",  # unknown from the first period that no cohort has reached
            F.when(F.max(step.isNull()).over(running), None).otherwise(F.product(step).over(running)),
        )
        .withColumn("base", F.last("observed_customers", ignorenulls=True).over(running))
    )
    return out.select(
        "cohort_date",
        "period",
        "observed_customers",
        F.when(F.col("observed"), F.col("observed_customers").cast("double"))
        .otherwise(F.col("base") * F.col("growth"))
        .alias("forecast_customers"),
        (~F.col("observed")).alias("is_forecast"),
    )


# Customer-months with cohort and period, as a DuckDB CTE over the cleaned lines. The
# cohort comes from a join to per-customer minima, so the SQL checks the window form.
_MEMBERSHIP_CTE = """
WITH valid AS (
  SELECT * FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY invoice_no, stock_code, quantity
      ORDER BY invoice_date ASC NULLS FIRST, customer_id ASC NULLS FIRST,
               unit_price ASC NULLS FIRST, description ASC NULLS FIRST,
               country ASC NULLS FIRST) AS rn
  FROM valid
), clean AS (SELECT * FROM ranked WHERE rn = 1),
cohort AS (
  SELECT customer_id, min(invoice_date) AS first_purchase_date FROM clean GROUP BY customer_id
), tagged AS (
  SELECT c.*, g.first_purchase_date,
         CAST(date_trunc('month', g.first_purchase_date) AS DATE) AS cohort_date,
         CAST(12 * (year(c.invoice_date) - year(g.first_purchase_date))
              + (month(c.invoice_date) - month(g.first_purchase_date)) + 1 AS BIGINT)
           AS cohort_index
  FROM clean c JOIN cohort g USING (customer_id)
), membership AS (
  SELECT DISTINCT customer_id AS customer_number, cohort_date, cohort_index FROM tagged
)
"""

# DuckDB statement of each customer's cohort.
COHORT_ASSIGNMENT_SQL = _MEMBERSHIP_CTE + """
SELECT customer_id, first_purchase_date,
       CAST(year(first_purchase_date) AS BIGINT) AS cohort_year,
       CAST(month(first_purchase_date) AS BIGINT) AS cohort_month
FROM cohort
"""

# DuckDB statement of the per-line cohort activity.
COHORT_ACTIVITY_SQL = _MEMBERSHIP_CTE + """
SELECT customer_id,
       CAST(year(first_purchase_date) AS BIGINT) AS cohort_year,
       CAST(month(first_purchase_date) AS BIGINT) AS cohort_month,
       CAST(year(invoice_date) AS BIGINT) AS order_year,
       CAST(month(invoice_date) AS BIGINT) AS order_month,
       CAST(year(invoice_date) - year(first_purchase_date) AS BIGINT) AS order_year_diff,
       CAST(month(invoice_date) - month(first_purchase_date) AS BIGINT) AS order_month_diff,
       cohort_index
FROM tagged
"""

# DuckDB statement of the customer-period membership.
COHORT_MEMBERSHIP_SQL = _MEMBERSHIP_CTE + "SELECT * FROM membership"

_PERIOD_COUNTS = ",\n".join(
    f"  CAST(count(*) FILTER (WHERE cohort_index = {k}) AS BIGINT) AS period_{k}" for k in PERIODS
)

# DuckDB statement of the 13-period retention matrix.
RETENTION_MATRIX_SQL = _MEMBERSHIP_CTE + f"""
SELECT cohort_date,
{_PERIOD_COUNTS}
FROM membership GROUP BY cohort_date
"""

_RATES = ",\n".join(
    f"  CAST(period_{k} AS DOUBLE) / nullif(period_1, 0) * 100 AS period_{k}" for k in PERIODS
)

# DuckDB statement of the retention rates.
RETENTION_RATE_SQL = (
    f"SELECT cohort_date,\n{_RATES}\nFROM ({RETENTION_MATRIX_SQL}) AS m"
)

_REVENUE_SUMS = ",\n".join(
    f"  coalesce(sum(quantity * unit_price) FILTER (WHERE cohort_index = {k}), 0.0) AS period_{k}"
    for k in PERIODS
)

# DuckDB statement of the cohort revenue matrix.
REVENUE_MATRIX_SQL = _MEMBERSHIP_CTE + f"""
SELECT cohort_date,
{_REVENUE_SUMS}
FROM tagged GROUP BY cohort_date
"""

# DuckDB statement of the retention matrix by customer country.
RETENTION_BY_COUNTRY_SQL = _MEMBERSHIP_CTE + f"""
, country AS (SELECT customer_id, min(country) AS country FROM clean GROUP BY customer_id)
SELECT country, cohort_date,
{_PERIOD_COUNTS}
FROM membership m JOIN country c ON m.customer_number = c.customer_id
GROUP BY country, cohort_date
"""

# DuckDB statement of the average retention curve.
AVERAGE_RETENTION_SQL = _MEMBERSHIP_CTE + """
, dated AS (SELECT * FROM membership WHERE cohort_date IS NOT NULL),
last AS (
  SELECT max(cohort_date + to_months(CAST(cohort_index - 1 AS INTEGER))) AS m FROM dated
), counts AS (
  SELECT cohort_date, cohort_index AS period, count(*) AS n FROM dated GROUP BY 1, 2
), grid AS (
  SELECT c.cohort_date, p.period
  FROM (SELECT DISTINCT cohort_date FROM dated) c
  CROSS JOIN (SELECT CAST(range AS BIGINT) AS period FROM range(1, 14)) p
), cells AS (
  SELECT g.cohort_date, g.period, coalesce(n.n, 0) AS customers,
         coalesce((SELECT n1.n FROM counts n1
                   WHERE n1.cohort_date = g.cohort_date AND n1.period = 1), 0) AS starting
  FROM grid g LEFT JOIN counts n USING (cohort_date, period), last
  WHERE g.cohort_date + to_months(CAST(g.period - 1 AS INTEGER)) <= last.m
)
SELECT period, CAST(count(*) AS BIGINT) AS cohorts,
       CAST(sum(starting) AS BIGINT) AS starting_customers,
       CAST(sum(customers) AS BIGINT) AS retained_customers,
       CAST(sum(customers) AS DOUBLE) / nullif(sum(starting), 0) * 100 AS retention_rate
FROM cells GROUP BY period
"""

# DuckDB statement of the monthly growth accounting.
GROWTH_ACCOUNTING_SQL = _MEMBERSHIP_CTE + """
, pairs AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month
  FROM clean WHERE invoice_date IS NOT NULL
), statuses AS (
  SELECT month,
         CASE WHEN lag(month) OVER w IS NULL THEN 'new'
              WHEN lag(month) OVER w = CAST(month - INTERVAL 1 MONTH AS DATE) THEN 'retained'
              ELSE 'resurrected' END AS status,
         CASE WHEN lead(month) OVER w IS NULL
                OR lead(month) OVER w > CAST(month + INTERVAL 1 MONTH AS DATE)
              THEN CAST(month + INTERVAL 1 MONTH AS DATE) END AS churn_month
  FROM pairs WINDOW w AS (PARTITION BY customer_id ORDER BY month)
), span AS (
  SELECT CAST(m AS DATE) AS month
  FROM (SELECT min(month) AS lo, max(month) AS hi FROM pairs) b,
       generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS g(m)
)
SELECT s.month,
       CAST(count(*) FILTER (WHERE t.status IS NOT NULL) AS BIGINT) AS active_customers,
       CAST(count(*) FILTER (WHERE t.status = 'new') AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE t.status = 'retained') AS BIGINT) AS retained_customers,
       CAST(count(*) FILTER (WHERE t.status = 'resurrected') AS BIGINT) AS resurrected_customers,
       CAST((SELECT count(*) FROM statuses c WHERE c.churn_month = s.month) AS BIGINT)
         AS churned_customers
FROM span s LEFT JOIN statuses t ON t.month = s.month
GROUP BY s.month
"""

# DuckDB statement of the lifetime value per cohort and period.
LIFETIME_VALUE_SQL = "WITH clean AS (" + CLEAN_LINES_SQL + """),
dated AS (
  SELECT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
         quantity * unit_price AS revenue
  FROM clean WHERE invoice_date IS NOT NULL
), starts AS (
  SELECT customer_id, min(month) AS cohort_date FROM dated GROUP BY customer_id
), sizes AS (
  SELECT cohort_date, count(*) AS starting_customers FROM starts GROUP BY cohort_date
), grid AS (
  SELECT cohort_date, starting_customers, CAST(unnest(generate_series(
           cohort_date, (SELECT max(month) FROM dated), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sizes
), sums AS (
  SELECT cohort_date, month, sum(revenue) AS revenue
  FROM dated JOIN starts USING (customer_id) GROUP BY cohort_date, month
), filled AS (
  SELECT cohort_date, month, starting_customers, coalesce(revenue, 0.0) AS revenue
  FROM grid LEFT JOIN sums USING (cohort_date, month)
)
SELECT cohort_date, date_diff('month', cohort_date, month) + 1 AS period, starting_customers, revenue,
       sum(revenue) OVER w AS cumulative_revenue,
       sum(revenue) OVER w / starting_customers AS lifetime_value
FROM filled WINDOW w AS (PARTITION BY cohort_date ORDER BY month)
"""

# DuckDB statement of the return curve: each row asks all customers again.
RETURN_CURVE_SQL = "WITH clean AS (" + CLEAN_LINES_SQL + """),
visits AS (
  SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS day FROM clean WHERE invoice_date IS NOT NULL
), firsts AS (
  SELECT customer_id, min(day) AS first FROM visits GROUP BY customer_id
), seconds AS (
  SELECT customer_id, first, min(day) FILTER (WHERE day > first) AS second
  FROM firsts JOIN visits USING (customer_id) GROUP BY customer_id, first
), waits AS (
  SELECT second IS NOT NULL AS came_back,
         coalesce(second, (SELECT max(day) FROM visits)) - first AS days
  FROM seconds
), steps AS (
  SELECT w.days, (SELECT count(*) FROM waits o WHERE o.days >= w.days) AS at_risk, count(*) AS returned
  FROM waits w WHERE came_back GROUP BY w.days
)
SELECT days, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS return_share
FROM steps
"""
