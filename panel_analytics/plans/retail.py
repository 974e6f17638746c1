"""Cleaning and trading summaries of invoice lines.

Cleaning keeps lines with a known customer, a positive quantity and a positive
price, then one line per (invoice_no, stock_code, quantity): the earliest by
invoice_date, customer_id, unit_price, description, country, NULLs first. Keys
compare exactly, so case, blanks and Unicode forms count.

The ``*_SQL`` constants state the same results in DuckDB SQL over tables named
like the inputs; the test suite compares both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panel_analytics.functions import fold_text, month_start, ratio
from panel_analytics.operators import filter_of_repeated, keep_first, split_by_filter

LINE_COLUMNS = [
    "invoice_no", "stock_code", "description", "quantity",
    "invoice_date", "unit_price", "customer_id", "country",
]
# Two lines are copies of each other when they agree on this key.
DUPLICATE_KEY = ["invoice_no", "stock_code", "quantity"]
# Among copies the first line in this order (ascending, NULLs first) is kept.
KEEP_ORDER = ["invoice_date", "customer_id", "unit_price", "description", "country"]
# Outcome of a line that survives cleaning.
CLEAN = "clean"


def is_valid(customer: str = "customer_id") -> Column:
    """Known customer, positive quantity and positive price; NULL comparisons count as false."""
    return F.coalesce(
        F.col(customer).isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") > 0),
        F.lit(False),
    )


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines with a customer, quantity > 0 and unit_price > 0 (filters reach the Parquet scan)."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .where(F.col("quantity") > 0)
        .where(F.col("unit_price") > 0)
    )


def clean_lines(lines: DataFrame, keep: Callable[..., DataFrame] = keep_first) -> DataFrame:
    """Cleaned invoice lines: the eight input columns plus ``dup_value`` (always 1).

    Jobs over large tables pass ``keep_first_of_few``, which moves only lines with copies.
    """
    return keep(
        valid_lines(lines).select(*LINE_COLUMNS), DUPLICATE_KEY, KEEP_ORDER, rank_col="dup_value"
    )


# Columns of a clean line that the cohort and trading summaries read.
FACT_COLUMNS = [*DUPLICATE_KEY, "invoice_date", "customer_id", "unit_price"]


def clean_facts(
    lines: DataFrame, with_price: bool = True, keep: Callable[..., DataFrame] = keep_first
) -> DataFrame:
    """Key, invoice_date, customer_id and (by default) unit_price of the cleaned lines.

    Equal to projecting :func:`clean_lines` on these columns: they are a prefix
    of the keep order, so the kept line's values are the smallest (date,
    customer[, price]) of its key whatever later fields break ties. Leaving out
    the free-text columns (and the price, for analyses of who bought when)
    keeps them out of the scan, the shuffle and the sort.
    """
    order = KEEP_ORDER[:3] if with_price else KEEP_ORDER[:2]
    columns = [*DUPLICATE_KEY, *order]
    return keep(valid_lines(lines).select(*columns), DUPLICATE_KEY, order)


def revenue() -> Column:
    return F.col("quantity") * F.col("unit_price")


def cleaning_audit(lines: DataFrame) -> DataFrame:
    """Row counts at each cleaning stage, in one row (zeros on empty input).

    ``clean_rows`` counts distinct duplicate keys among valid rows; Spark
    shuffles only those keys, once, with partial de-duplication on the map side.
    """
    valid = is_valid()
    counts = lines.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customer_rows"),
        F.count_if(F.col("customer_id").isNotNull()).alias("with_customer_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_distinct(F.when(valid, F.struct(*DUPLICATE_KEY))).alias("clean_rows"),
    )
    return counts.select(
        "total_rows", "null_customer_rows", "with_customer_rows", "valid_rows",
        (F.col("valid_rows") - F.col("clean_rows")).alias("duplicate_rows"),
        "clean_rows",
    )


def lines_by_outcome(lines: DataFrame) -> DataFrame:
    """Every input line with its cleaning outcome: ``clean`` or the first rule it fails.

    Rules in order: null_customer, bad_quantity, bad_price, then duplicate for
    a valid line that loses to another copy of its key. Invalid lines never
    enter a shuffle. Identical valid lines are first counted with map-side
    combining, so a key with a huge number of copies is never gathered into one
    task; then the different lines of each key are ranked in the order of
    :func:`clean_lines`. One copy of the first is clean, all other copies are
    duplicates.
    """
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(~F.coalesce(F.col("quantity") > 0, F.lit(False)), F.lit("bad_quantity"))
        .otherwise(F.lit("bad_price"))
    )
    invalid = lines.where(~is_valid()).select(*LINE_COLUMNS, reason.alias("outcome"))
    copies = valid_lines(lines).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*DUPLICATE_KEY).orderBy(*[F.asc_nulls_first(c) for c in KEEP_ORDER])
    first = F.row_number().over(order) == 1
    outcome = F.when(F.col("first") & (F.col("copy") == 1), F.lit(CLEAN)).otherwise(F.lit("duplicate"))
    valid = copies.withColumn("first", first).select(
        *LINE_COLUMNS, "first", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("copy")
    )
    return invalid.unionByName(valid.select(*LINE_COLUMNS, outcome.alias("outcome")))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every input line that cleaning drops, with the first rule it fails as ``reason``.

    Together with the clean lines this partitions the input row for row.
    """
    return (
        lines_by_outcome(lines)
        .where(F.col("outcome") != CLEAN)
        .withColumnRenamed("outcome", "reason")
    )


def duplicate_report(lines: DataFrame) -> DataFrame:
    """Valid duplicate keys that occur more than once, and how their copies differ.

    Lines whose key doesn't repeat are left out before anything else is shuffled.
    Whole rows are then collapsed with their counts (a map-side combinable
    aggregate), so the per-key step sees one row per distinct variant.
    """
    valid = valid_lines(lines)
    repeated, _ = split_by_filter(valid, DUPLICATE_KEY, filter_of_repeated(valid, DUPLICATE_KEY))
    variants = repeated.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = variants.groupBy(*DUPLICATE_KEY).agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("unit_price").alias("distinct_prices"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )
    return per_key.where(F.col("row_count") >= 2).select(
        *DUPLICATE_KEY,
        "row_count",
        (F.col("row_count") - 1).alias("extra_rows"),
        "distinct_prices",
        "first_date",
        "last_date",
        (F.col("row_count") - F.col("distinct_rows")).alias("exact_copies"),
    )


def description_conflicts(lines: DataFrame) -> DataFrame:
    """Stock codes with two or more distinct descriptions, exactly and after folding case and blanks."""
    variants = lines.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("n"))
    per_code = variants.groupBy("stock_code").agg(
        F.count("description").alias("exact_variants"),
        F.count_distinct(fold_text("description")).alias("folded_variants"),
        F.coalesce(F.sum(F.when(F.col("description").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("null_rows"),
    )
    return per_code.where(F.col("exact_variants") >= 2)


def invoice_totals(clean: DataFrame) -> DataFrame:
    """Lines, units and revenue per invoice of cleaned lines."""
    return clean.groupBy("invoice_no").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("invoice_date").alias("invoice_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(revenue()).alias("revenue"),
    )


def _per_invoice(lines: DataFrame, *dims: Column, value: Column | None = None) -> DataFrame:
    """Lines rolled up to one row per (dims, customer, invoice), combined map-side.

    Summaries that count distinct customers and invoices read these rows
    instead of every line, so the expansion Spark uses for several distinct
    counts works on invoice-level rows.
    """
    v = revenue() if value is None else value
    return lines.groupBy(*dims, "customer_id", "invoice_no").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("quantity").alias("n_units"),
        F.sum(v).alias("n_value"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
    )


def monthly_summary(clean: DataFrame) -> DataFrame:
    """Calendar-month trading summary of dated clean lines."""
    dated = clean.where(F.col("invoice_date").isNotNull())
    per_invoice = _per_invoice(dated, month_start("invoice_date").alias("month"))
    return per_invoice.groupBy("month").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum("n_lines").alias("lines"),
        F.sum("n_units").alias("units"),
        F.sum("n_value").alias("revenue"),
    )


def cancellations_by_month(lines: DataFrame) -> DataFrame:
    """Cancelled invoices ('C' prefix), lines, units and value per month, from raw lines."""
    cancelled = lines.where(F.col("invoice_no").startswith("C")).where(
        F.col("invoice_date").isNotNull()
    )
    per_invoice = _per_invoice(
        cancelled, month_start("invoice_date").alias("month"),
        value=-F.col("quantity") * F.col("unit_price"),
    )
    return per_invoice.groupBy("month").agg(
        F.count_distinct("invoice_no").alias("cancelled_invoices"),
        F.sum("n_lines").alias("cancelled_lines"),
        (-F.sum("n_units")).alias("cancelled_units"),
        F.sum("n_value").alias("cancelled_value"),
        F.count_distinct("customer_id").alias("customers"),
    )


def customer_summary(clean: DataFrame) -> DataFrame:
    """Per-customer profile: cohort, first and last purchase, invoices, units, revenue, active months."""
    per_invoice = _per_invoice(clean, month_start("invoice_date").alias("month"))
    return per_invoice.groupBy("customer_id").agg(
        month_start(F.min("first_date")).alias("cohort_date"),
        F.min("first_date").alias("first_purchase"),
        F.max("last_date").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum("n_lines").alias("lines"),
        F.sum("n_units").alias("units"),
        F.sum("n_value").alias("revenue"),
        F.count_distinct("month").alias("active_months"),
    )


def product_revenue(clean: DataFrame) -> DataFrame:
    """Lines, units, revenue, customers and invoices per exact stock code."""
    return clean.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(revenue()).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_no").alias("invoices"),
    )


def country_summary(clean: DataFrame) -> DataFrame:
    """Customers, invoices and revenue per country, with each country's share of all revenue.

    The share is taken over the aggregated rows, one per country, so the
    single-partition total only ever sees as many rows as there are countries.
    """
    per_invoice = _per_invoice(clean, F.col("country"))
    per_country = per_invoice.groupBy("country").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum("n_lines").alias("lines"),
        F.sum("n_units").alias("units"),
        F.sum("n_value").alias("revenue"),
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return per_country.withColumn("share_of_revenue", ratio("revenue", total))


def customer_spend_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact customer count and maximum, approximate 50th, 90th and 99th revenue percentiles.

    ``percentile_approx`` keeps a bounded sketch per partition and merges them;
    its rank error is at most ``n / accuracy``.
    """
    per_customer = clean.groupBy("customer_id").agg(F.sum(revenue()).alias("revenue"))
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        q.alias("q"),
        F.max("revenue").alias("max_revenue"),
    ).select(
        "customers",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
        "max_revenue",
    )


def monthly_active_customers_approx(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per month with HyperLogLog++ sketches merged map-side."""
    dated = clean.where(F.col("invoice_date").isNotNull())
    return dated.groupBy(month_start("invoice_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_customers")
    )


def price_history(clean: DataFrame) -> DataFrame:
    """Days on which a stock code's price changed, with the previous and new price.

    A code's price on a day is the lowest unit price among its dated clean
    lines that day (one row per code and day, combined map-side); a change is a
    day whose price differs from the code's previous priced day. Each code's
    window holds at most one row per calendar day.
    """
    daily = clean.where(F.col("invoice_date").isNotNull()).groupBy(
        "stock_code", F.col("invoice_date").cast("date").alias("date")
    ).agg(F.min("unit_price").alias("new_price"))
    w = Window.partitionBy("stock_code").orderBy("date")
    with_prev = daily.select(
        "stock_code",
        "date",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("new_price").over(w).alias("old_price"),
        "new_price",
    )
    return with_prev.where(F.col("old_price") != F.col("new_price"))


def rolling_active_customers_approx(
    clean: DataFrame, months: int = 3, lg_config_k: int = 14
) -> DataFrame:
    """Approximate distinct customers active in each month and the ``months - 1`` before it.

    A distinct count over a sliding window cannot be a window function, but
    HyperLogLog sketches merge: one sketch is built per month (combined
    map-side), and each month unions the sketches of its calendar window. The
    window runs over one row per month, so a single partition suffices.
    """
    dated = clean.where(F.col("invoice_date").isNotNull())
    sketches = dated.groupBy(month_start("invoice_date").alias("month")).agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch")
    )
    month_number = F.year("month") * 12 + F.month("month")
    window = Window.partitionBy().orderBy(month_number).rangeBetween(-(months - 1), 0)
    return sketches.select(
        "month",
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            f"active_customers_{months}m"
        ),
    )


# DuckDB statement of the cleaned lines.
CLEAN_LINES_SQL = """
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
)
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country, CAST(rn AS BIGINT) AS dup_value
FROM ranked WHERE rn = 1
"""

# DuckDB statement of the cleaning audit.
CLEANING_AUDIT_SQL = """
WITH c AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_rows,
         count(*) FILTER (WHERE customer_id IS NOT NULL) AS with_customer_rows,
         count(*) FILTER (WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0)
           AS valid_rows,
         (SELECT count(*) FROM (SELECT DISTINCT invoice_no, stock_code, quantity
            FROM invoice_lines
            WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0)) AS clean_rows
  FROM invoice_lines
)
SELECT CAST(total_rows AS BIGINT) AS total_rows,
       CAST(null_customer_rows AS BIGINT) AS null_customer_rows,
       CAST(with_customer_rows AS BIGINT) AS with_customer_rows,
       CAST(valid_rows AS BIGINT) AS valid_rows,
       CAST(valid_rows - clean_rows AS BIGINT) AS duplicate_rows,
       CAST(clean_rows AS BIGINT) AS clean_rows
FROM c
"""

# DuckDB statement of the rejected lines and their reasons.
REJECTED_LINES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY invoice_no, stock_code, quantity
      ORDER BY invoice_date ASC NULLS FIRST, customer_id ASC NULLS FIRST,
               unit_price ASC NULLS FIRST, description ASC NULLS FIRST,
               country ASC NULLS FIRST) AS rn
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
)
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country,
       CASE WHEN customer_id IS NULL THEN 'null_customer'
            WHEN NOT coalesce(quantity > 0, false) THEN 'bad_quantity'
            ELSE 'bad_price' END AS reason
FROM invoice_lines
WHERE NOT coalesce(customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0, false)
UNION ALL
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country, 'duplicate' AS reason
FROM ranked WHERE rn > 1
"""

# DuckDB statement of the duplicate-key report.
DUPLICATE_REPORT_SQL = """
WITH v AS (
  SELECT * FROM invoice_lines
  WHERE customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0
), k AS (
  SELECT invoice_no, stock_code, quantity, count(*) AS row_count,
         count(DISTINCT unit_price) AS distinct_prices,
         min(invoice_date) AS first_date, max(invoice_date) AS last_date
  FROM v GROUP BY invoice_no, stock_code, quantity HAVING count(*) >= 2
), d AS (
  SELECT invoice_no, stock_code, quantity, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM v) GROUP BY invoice_no, stock_code, quantity
)
SELECT k.invoice_no, k.stock_code, k.quantity,
       CAST(row_count AS BIGINT) AS row_count, CAST(row_count - 1 AS BIGINT) AS extra_rows,
       CAST(distinct_prices AS BIGINT) AS distinct_prices, first_date, last_date,
       CAST(row_count - distinct_rows AS BIGINT) AS exact_copies
FROM k JOIN d USING (invoice_no, stock_code, quantity)
"""

# DuckDB statement of the description conflicts.
DESCRIPTION_CONFLICTS_SQL = """
SELECT stock_code,
       CAST(count(DISTINCT description) AS BIGINT) AS exact_variants,
       CAST(count(DISTINCT lower(regexp_replace(description, '^\\s+|\\s+$', '', 'g'))) AS BIGINT)
         AS folded_variants,
       CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) AS null_rows
FROM invoice_lines
GROUP BY stock_code
HAVING count(DISTINCT description) >= 2
"""

# Cleaned lines as a DuckDB CTE, reused by the summaries below.
_CLEAN_CTE = "WITH clean AS (" + CLEAN_LINES_SQL + ")\n"

# DuckDB statement of the invoice totals.
INVOICE_TOTALS_SQL = _CLEAN_CTE + """
SELECT invoice_no, min(customer_id) AS customer_id, min(invoice_date) AS invoice_date,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       sum(quantity * unit_price) AS revenue
FROM clean GROUP BY invoice_no
"""

# DuckDB statement of the monthly trading summary.
MONTHLY_SUMMARY_SQL = _CLEAN_CTE + """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       sum(quantity * unit_price) AS revenue
FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1
"""

# DuckDB statement of the monthly cancellations.
CANCELLATIONS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS cancelled_invoices,
       CAST(count(*) AS BIGINT) AS cancelled_lines,
       CAST(sum(-quantity) AS BIGINT) AS cancelled_units,
       sum(-quantity * unit_price) AS cancelled_value,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM invoice_lines
WHERE starts_with(invoice_no, 'C') AND invoice_date IS NOT NULL
GROUP BY 1
"""

# DuckDB statement of the customer profiles.
CUSTOMER_SUMMARY_SQL = _CLEAN_CTE + """
SELECT customer_id,
       CAST(date_trunc('month', min(invoice_date)) AS DATE) AS cohort_date,
       min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       sum(quantity * unit_price) AS revenue,
       CAST(count(DISTINCT date_trunc('month', invoice_date)) AS BIGINT) AS active_months
FROM clean GROUP BY customer_id
"""

# DuckDB statement of the product revenue.
PRODUCT_REVENUE_SQL = _CLEAN_CTE + """
SELECT stock_code, CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       sum(quantity * unit_price) AS revenue,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices
FROM clean GROUP BY stock_code
"""

# DuckDB statement of the country summary.
COUNTRY_SUMMARY_SQL = _CLEAN_CTE + """
, c AS (
  SELECT country, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers,
         CAST(count(DISTINCT invoice_no) AS BIGINT) AS invoices,
         CAST(count(*) AS BIGINT) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
         sum(quantity * unit_price) AS revenue
  FROM clean GROUP BY country
)
SELECT *, revenue / nullif(sum(revenue) OVER (), 0) * 100 AS share_of_revenue FROM c
"""

# DuckDB statement of the price history.
PRICE_HISTORY_SQL = _CLEAN_CTE + """
, daily AS (
  SELECT stock_code, CAST(invoice_date AS DATE) AS date, min(unit_price) AS new_price
  FROM clean WHERE invoice_date IS NOT NULL GROUP BY 1, 2
), p AS (
  SELECT stock_code, date,
         lag(date) OVER (PARTITION BY stock_code ORDER BY date) AS previous_date,
         lag(new_price) OVER (PARTITION BY stock_code ORDER BY date) AS old_price,
         new_price
  FROM daily
)
SELECT * FROM p WHERE old_price <> new_price
"""
