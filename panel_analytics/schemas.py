"""Declared schemas of the three input tables and of the vaccination staging table."""

from pyspark.sql import types as T

# One row per invoice line of the shop's order export.
INVOICE_LINES = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
])

# One row per location and day of the case report feed; NULL continent marks a stored roll-up.
CASE_REPORTS = T.StructType([
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("new_cases", T.LongType()),
    T.StructField("total_cases", T.LongType()),
    T.StructField("total_deaths", T.LongType()),
    T.StructField("new_deaths", T.LongType()),
])

# One row per location and day of the dose report feed; doses arrive as text.
VACCINATION_REPORTS = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("new_vaccinations", T.StringType()),
    T.StructField("total_vaccinations", T.LongType()),
])

# Column list of the typed vaccination staging table, in insert order.
STAGING_COLUMNS_DDL = (
    "continent VARCHAR(255), location VARCHAR(255), date TIMESTAMP_NTZ, "
    "population DECIMAL(18,0), new_vaccinations DECIMAL(18,0), "
    "total_vaccination_rundown DECIMAL(18,0)"
)

STAGING = T.StructType([
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("population", T.DecimalType(18, 0)),
    T.StructField("new_vaccinations", T.DecimalType(18, 0)),
    T.StructField("total_vaccination_rundown", T.DecimalType(18, 0)),
])

TABLE_SCHEMAS = {
    "invoice_lines": INVOICE_LINES,
    "case_reports": CASE_REPORTS,
    "vaccination_reports": VACCINATION_REPORTS,
}
