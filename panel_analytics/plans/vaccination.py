"""Running vaccination totals from daily dose reports joined to case reports.

Doses arrive as text. They are parsed once, before filtering: edge white space
is trimmed, a decimal number is truncated toward zero, anything else is NULL.
Case and dose rows pair on exactly equal (location, date); only country rows
with more than one dose that day are kept, and the running total per location
is taken in date order with a RANGE frame, so equal dates share one total.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panel_analytics.functions import contains_text, dose_text_form, fold_text, parse_doses, ratio
from panel_analytics.operators import keep_largest, running_sum
from panel_analytics.plans.epidemic import DEFAULT_PLACE, REPORT_DEDUP_SQL, countries, report_dedup
from panel_analytics.schemas import STAGING_COLUMNS_DDL
from panel_analytics.sources.sinks import append, create_table, drop_table, publish_view

STAGING_TABLE = "percent_population_vaccinated"
VIEW_NAME = "percentage_population_vaccinated"


def with_doses(vacc: DataFrame) -> DataFrame:
    return vacc.withColumn("doses", parse_doses("new_vaccinations"))


def dose_pairs(
    cases: DataFrame, vacc: DataFrame, place: str = DEFAULT_PLACE, above: int = 1
) -> DataFrame:
    """Country case rows paired with dose rows of equal location and date, doses > ``above``.

    The place and dose filters run on each side before the join; repeats on
    either side multiply, as in any equi-join.
    """
    c = countries(cases).where(contains_text("location", place)).select(
        "continent", "location", "date", "population"
    )
    v = (
        with_doses(vacc)
        .where(contains_text("location", place))
        .where(F.col("doses") > above)
        .select("location", "date", "doses", "total_vaccinations")
    )
    return c.join(v, ["location", "date"], "inner")


def with_running_doses(pairs: DataFrame) -> DataFrame:
    """Kept pairs with ``total_vaccination_rolling``: doses of the location up to their date.

    Equal dates share one total. A location reports once a day, give or take
    repeats, so its window stays a short series at any data volume.
    """
    return pairs.withColumn("total_vaccination_rolling", running_sum("doses", ["location"], "date"))


def rolling_vaccinations(
    cases: DataFrame, vacc: DataFrame, place: str = DEFAULT_PLACE, ordered: bool = True
) -> DataFrame:
    """Kept pairs with their doses and the running dose total of their location."""
    pairs = with_running_doses(dose_pairs(cases, vacc, place))
    out = pairs.select(
        "continent",
        "location",
        "date",
        "population",
        F.col("doses").alias("new_vaccinations"),
        "total_vaccination_rolling",
    )
    if ordered:
        out = out.orderBy(
            F.asc_nulls_first("continent"), F.asc_nulls_first("location"), F.asc_nulls_first("date")
        )
    return out


def vaccination_percentage(
    cases: DataFrame, vacc: DataFrame, place: str = DEFAULT_PLACE, ordered: bool = True
) -> DataFrame:
    """Running dose totals as a percentage of population (doses, not people: may exceed 100)."""
    rolled = rolling_vaccinations(cases, vacc, place, ordered=False).withColumn(
        "total_vaccination_percentage", ratio("total_vaccination_rolling", "population")
    )
    if ordered:
        rolled = rolled.orderBy(
            F.asc_nulls_first("continent"), F.asc_nulls_first("location"), F.asc_nulls_first("date")
        )
    return rolled


def vaccination_peak_percentage(cases: DataFrame, vacc: DataFrame) -> DataFrame:
    """Per location, over all places: population, highest running doses and highest percentage."""
    pct = vaccination_percentage(cases, vacc, place="", ordered=False)
    return pct.groupBy("location").agg(
        F.max("population").alias("population"),
        F.max("total_vaccination_rolling").alias("highest_total_vaccinations"),
        F.max("total_vaccination_percentage").alias("highest_vaccination_percentage"),
    )


def fatality_by_coverage(cases: DataFrame, vacc: DataFrame) -> DataFrame:
    """Cases, deaths and their ratio by the doses per person known on the day of the report.

    Each country day takes the newest reported dose total of its location up to that
    day, 0 before the first. ``band`` counts full tens of doses per 100 people. Both
    tables first come down to one row per location and day, so the series that the
    totals are carried along are short.
    """
    case_days = (
        countries(report_dedup(cases))
        .where(F.col("population") > 0)
        .select("location", "date", "population", "new_cases", "new_deaths")
    )
    totals = (
        vacc.where(F.col("total_vaccinations").isNotNull())
        .groupBy("location", "date")
        .agg(F.max("total_vaccinations").alias("doses"))
    )
    # Rows of the same date are peers, so a day also sees its own total.
    up_to_day = Window.partitionBy("location").orderBy("date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    known = (
        case_days.unionByName(totals, allowMissingColumns=True)
        .withColumn("doses", F.coalesce(F.last("doses", ignorenulls=True).over(up_to_day), F.lit(0)))
        .where(F.col("population").isNotNull())
    )
    band = F.expr("(doses * 10 - pmod(doses * 10, population)) div population")
    per_location = known.groupBy(band.alias("band"), "location").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("new_cases").alias("cases"),
        F.sum("new_deaths").alias("deaths"),
    )
    return per_location.groupBy("band").agg(
        F.count(F.lit(1)).alias("locations"),
        F.sum("days").alias("case_days"),
        F.sum("cases").alias("new_cases"),
        F.sum("deaths").alias("new_deaths"),
    ).withColumn(
        "death_percentage", F.when(F.col("new_cases") > 0, ratio("new_deaths", "new_cases"))
    )


def stage_vaccinations(
    spark: SparkSession,
    cases: DataFrame,
    vacc: DataFrame,
    folder: str,
    place: str = DEFAULT_PLACE,
    name: str = STAGING_TABLE,
) -> DataFrame:
    """Drops, creates and fills the typed staging table, then reads it back with the percentage.

    Every run creates the table in a new sub-folder of ``folder``, because
    dropping a table with a location keeps its files; a second run therefore
    holds the same rows, never twice as many.
    """
    drop_table(spark, name)
    create_table(spark, name, STAGING_COLUMNS_DDL, f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}")
    rows = rolling_vaccinations(cases, vacc, place, ordered=False).select(
        "continent",
        "location",
        F.col("date").cast("timestamp_ntz"),
        "population",
        "new_vaccinations",
        "total_vaccination_rolling",
    )
    append(rows, name)
    staged = spark.table(name)
    return staged.withColumn(
        "total_vaccination_percentage", ratio("total_vaccination_rundown", "population")
    )


def vaccination_view_sql(
    place: str = DEFAULT_PLACE,
    cases_table: str = "case_reports",
    vacc_table: str = "vaccination_reports",
) -> str:
    """Spark SQL of the published view, resolved against the named tables on every read."""
    lit = place.replace("\\", "\\\\").replace("'", "\\'")
    trimmed = r"regexp_replace(v.new_vaccinations, R'^\s+|\s+\z', '')"
    doses = (
        f"CASE WHEN {trimmed} RLIKE R'^[+-]?[0-9]+(\\.[0-9]+)?\\z' "
        f"THEN try_cast(regexp_extract({trimmed}, R'^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )
    return f"""
WITH pairs AS (
  SELECT * FROM (
    SELECT c.continent, c.location, c.date, c.population,
           {doses} AS new_vaccinations, v.total_vaccinations
    FROM {cases_table} c JOIN {vacc_table} v ON c.location = v.location AND c.date = v.date
    WHERE c.continent IS NOT NULL
      AND instr(lower(c.location), lower('{lit}')) > 0
  ) WHERE new_vaccinations > 1
)
SELECT *, sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date
         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_vaccination_rundown
FROM pairs
"""


def publish_vaccination_view(
    spark: SparkSession,
    place: str = DEFAULT_PLACE,
    name: str = VIEW_NAME,
    cases_table: str = "case_reports",
    vacc_table: str = "vaccination_reports",
) -> DataFrame:
    """Creates or replaces the view of running doses next to the reported cumulative doses."""
    return publish_view(spark, name, vaccination_view_sql(place, cases_table, vacc_table))


def unmatched_doses(cases: DataFrame, vacc: DataFrame) -> DataFrame:
    """Dose reports without a case report of equal location and date, and why.

    ``reason`` is ``date`` if the location has case reports on other dates only,
    ``spelling`` if it has some under a name that differs in case or edge white
    space, else ``place``. ``case_location`` is the name meant, if there is one.
    """
    days = cases.select("location", "date").distinct()
    missing = vacc.join(days, ["location", "date"], "left_anti")
    known = cases.select("location").distinct()
    exact = known.select("location", F.col("location").alias("same_name"))
    folded = known.groupBy(fold_text("location").alias("folded")).agg(
        F.min("location").alias("similar_name")
    )
    found = missing.join(exact, "location", "left").join(
        folded, fold_text(missing["location"]) == folded["folded"], "left"
    )
    return found.select(
        "location", "date", "new_vaccinations", "total_vaccinations",
        F.when(F.col("same_name").isNotNull(), "date")
        .when(F.col("similar_name").isNotNull(), "spelling")
        .otherwise("place")
        .alias("reason"),
        F.coalesce("same_name", "similar_name").alias("case_location"),
    )


def case_vaccination_panel(cases: DataFrame, vacc: DataFrame) -> DataFrame:
    """Every case row with its dose reports of exactly equal location and date, where they exist."""
    v = with_doses(vacc).select(
        "location", "date", F.col("doses").alias("new_vaccinations"), "total_vaccinations"
    )
    joined = cases.join(v, ["location", "date"], "left")
    return joined.select(
        "continent", "location", "date", "population", "new_cases", "total_cases",
        "total_deaths", "new_vaccinations", "total_vaccinations",
    )


def vaccination_location_summary(vacc: DataFrame) -> DataFrame:
    """Per exact location: report rows and days, span, parsed dose sum, unparsed rows, max total."""
    return with_doses(vacc).groupBy("location").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_distinct("date").alias("report_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("doses").alias("doses"),
        F.count_if(F.col("doses").isNull()).alias("unparsed_rows"),
        F.max("total_vaccinations").alias("max_reported_total"),
    )


def vaccination_text_audit(vacc: DataFrame) -> DataFrame:
    """Rows per form of the dose text: null, blank, integer, decimal, padded, other."""
    return vacc.groupBy(dose_text_form("new_vaccinations").alias("form")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def vaccination_dedup(vacc: DataFrame) -> DataFrame:
    """One dose report per exact (location, date): the largest by doses, total, text; NULL lowest."""
    kept = keep_largest(
        with_doses(vacc), ["location", "date"], ["doses", "total_vaccinations", "new_vaccinations"]
    )
    return kept.select("location", "date", "new_vaccinations", "doses", "total_vaccinations")


# Parsed doses in DuckDB: edge white space trimmed, decimal truncated toward zero.
DOSES_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace(new_vaccinations, '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(regexp_extract("
    "regexp_replace(new_vaccinations, '^\\s+|\\s+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS BIGINT) END"
)


def rolling_vaccinations_sql(place: str = DEFAULT_PLACE) -> str:
    """DuckDB statement of the running dose totals for ``place``."""
    p = place.replace("'", "''")
    return f"""
WITH v AS (SELECT *, {DOSES_SQL} AS doses FROM vaccination_reports),
pairs AS (
  SELECT c.continent, c.location, c.date, c.population, v.doses, v.total_vaccinations
  FROM case_reports c JOIN v ON c.location = v.location AND c.date = v.date
  WHERE c.continent IS NOT NULL AND strpos(lower(c.location), lower('{p}')) > 0
    AND v.doses > 1
)
SELECT continent, location, date, population, doses AS new_vaccinations,
       CAST(sum(doses) OVER (PARTITION BY location ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS total_vaccination_rolling
FROM pairs
ORDER BY continent ASC NULLS FIRST, location ASC NULLS FIRST, date ASC NULLS FIRST
"""


def vaccination_percentage_sql(place: str = DEFAULT_PLACE) -> str:
    """DuckDB statement of the running dose percentage for ``place``."""
    return f"""
SELECT *, CAST(total_vaccination_rolling AS DOUBLE) / nullif(population, 0) * 100
         AS total_vaccination_percentage
FROM ({rolling_vaccinations_sql(place)}) AS r
ORDER BY continent ASC NULLS FIRST, location ASC NULLS FIRST, date ASC NULLS FIRST
"""


def vaccination_view_duckdb_sql(place: str = DEFAULT_PLACE) -> str:
    """DuckDB statement of the rows of the published view for ``place``."""
    p = place.replace("'", "''")
    return f"""
WITH v AS (SELECT *, {DOSES_SQL} AS doses FROM vaccination_reports),
pairs AS (
  SELECT c.continent, c.location, c.date, c.population, v.doses, v.total_vaccinations
  FROM case_reports c JOIN v ON c.location = v.location AND c.date = v.date
  WHERE c.continent IS NOT NULL AND strpos(lower(c.location), lower('{p}')) > 0
    AND v.doses > 1
)
SELECT continent, location, date, population, doses AS new_vaccinations, total_vaccinations,
       CAST(sum(doses) OVER (PARTITION BY location ORDER BY date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS total_vaccination_rundown
FROM pairs
"""


def staged_rows_sql(place: str = DEFAULT_PLACE) -> str:
    """DuckDB statement of the running-dose rows as typed for the staging table."""
    return f"""
SELECT continent, location, CAST(date AS TIMESTAMP) AS date,
       CAST(population AS DECIMAL(18,0)) AS population,
       CAST(new_vaccinations AS DECIMAL(18,0)) AS new_vaccinations,
       CAST(total_vaccination_rolling AS DECIMAL(18,0)) AS total_vaccination_rundown
FROM ({rolling_vaccinations_sql(place)}) AS r
"""


def vaccination_staged_sql(place: str = DEFAULT_PLACE) -> str:
    """DuckDB statement of the staged rows read back with their percentage."""
    return f"""
SELECT *, CAST(total_vaccination_rundown AS DOUBLE)
          / nullif(CAST(population AS DOUBLE), 0) * 100 AS total_vaccination_percentage
FROM ({staged_rows_sql(place)}) AS s
"""


# DuckDB statement of the dose reports that match no case report.
UNMATCHED_DOSES_SQL = """
SELECT v.location, v.date, v.new_vaccinations, v.total_vaccinations,
       CASE WHEN v.location IN (SELECT location FROM case_reports) THEN 'date'
            WHEN lower(trim(v.location)) IN (SELECT lower(trim(location)) FROM case_reports)
            THEN 'spelling' ELSE 'place' END AS reason,
       CASE WHEN v.location IN (SELECT location FROM case_reports) THEN v.location
            ELSE (SELECT min(c.location) FROM case_reports c
                  WHERE lower(trim(c.location)) = lower(trim(v.location))) END AS case_location
FROM vaccination_reports v
WHERE NOT EXISTS (SELECT 1 FROM case_reports c WHERE c.location = v.location AND c.date = v.date)
"""

# DuckDB statement of the case and dose panel.
CASE_VACCINATION_PANEL_SQL = f"""
WITH v AS (SELECT *, {DOSES_SQL} AS doses FROM vaccination_reports)
SELECT c.continent, c.location, c.date, c.population, c.new_cases, c.total_cases,
       c.total_deaths, v.doses AS new_vaccinations, v.total_vaccinations
FROM case_reports c LEFT JOIN v ON c.location = v.location AND c.date = v.date
"""

# DuckDB statement of the dose report summary per location.
VACCINATION_LOCATION_SUMMARY_SQL = f"""
WITH v AS (SELECT *, {DOSES_SQL} AS doses FROM vaccination_reports)
SELECT location, CAST(count(*) AS BIGINT) AS report_rows,
       CAST(count(DISTINCT date) AS BIGINT) AS report_days,
       min(date) AS first_date, max(date) AS last_date,
       CAST(sum(doses) AS BIGINT) AS doses,
       CAST(count(*) FILTER (WHERE doses IS NULL) AS BIGINT) AS unparsed_rows,
       max(total_vaccinations) AS max_reported_total
FROM v GROUP BY location
"""

# DuckDB statement of the dose text audit.
VACCINATION_TEXT_AUDIT_SQL = """
SELECT form, CAST(count(*) AS BIGINT) AS "rows" FROM (
  SELECT CASE
    WHEN new_vaccinations IS NULL THEN 'null'
    WHEN regexp_full_match(new_vaccinations, '[ \\t]*') THEN 'blank'
    WHEN regexp_full_match(new_vaccinations, '[0-9]+') THEN 'integer'
    WHEN regexp_full_match(new_vaccinations, '[0-9]+\\.[0-9]+') THEN 'decimal'
    WHEN regexp_full_match(regexp_replace(new_vaccinations, '^[ \\t]+|[ \\t]+$', '', 'g'),
                           '[0-9]+(\\.[0-9]+)?') THEN 'padded'
    ELSE 'other' END AS form
  FROM vaccination_reports
) GROUP BY form
"""

# DuckDB statement of the dose report de-duplication.
VACCINATION_DEDUP_SQL = f"""
WITH v AS (SELECT *, {DOSES_SQL} AS doses FROM vaccination_reports)
SELECT location, date, new_vaccinations, doses, total_vaccinations FROM (
  SELECT *, row_number() OVER (PARTITION BY location, date
      ORDER BY doses DESC NULLS LAST, total_vaccinations DESC NULLS LAST,
               new_vaccinations DESC NULLS LAST) AS rn
  FROM v
) WHERE rn = 1
"""

# DuckDB statement of the peak vaccination percentage over all places.
VACCINATION_PEAK_PERCENTAGE_SQL = f"""
SELECT location, max(population) AS population,
       max(total_vaccination_rolling) AS highest_total_vaccinations,
       max(total_vaccination_percentage) AS highest_vaccination_percentage
FROM ({vaccination_percentage_sql('')}) AS p GROUP BY location
"""

# DuckDB statement of fatality by dose coverage.
FATALITY_BY_COVERAGE_SQL = "WITH reports AS (" + REPORT_DEDUP_SQL + """),
case_days AS (
  SELECT * FROM reports WHERE continent IS NOT NULL AND population > 0
), totals AS (
  SELECT location, date, max(total_vaccinations) AS doses
  FROM vaccination_reports WHERE total_vaccinations IS NOT NULL GROUP BY location, date
), known AS (
  SELECT c.*, coalesce(t.doses, 0) AS doses
  FROM case_days c ASOF LEFT JOIN totals t ON c.location = t.location AND c.date >= t.date
)
SELECT CAST(floor(10.0 * doses / population) AS BIGINT) AS band,
       count(DISTINCT location) AS locations, count(*) AS case_days,
       CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       CASE WHEN sum(new_cases) > 0
            THEN CAST(sum(new_deaths) AS DOUBLE) / sum(new_cases) * 100 END AS death_percentage
FROM known GROUP BY band
"""
