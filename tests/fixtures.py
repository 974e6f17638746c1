"""Small invented inputs with the awkward rows the cleaning and epidemic rules must handle."""

import datetime as dt

from panel_analytics.schemas import CASE_REPORTS, INVOICE_LINES, VACCINATION_REPORTS


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def d(s):
    return None if s is None else dt.date.fromisoformat(s)


# Invented shop lines: copies, a re-priced copy, returns, a free item, a guest line,
# an undated line and a purchase one minute after New Year.
RETAIL_ROWS = [
    ("A1", "S1", "mug", 2, ts("2010-12-31 23:59:00"), 1.5, 1, "UK"),
    ("A1", "S1", "mug", 2, ts("2010-12-31 23:59:00"), 1.5, 1, "UK"),
    ("A1", "S1", "mug", 2, ts("2010-12-31 23:59:00"), 9.0, 1, "UK"),
    ("A1", "S1", "mug", 3, ts("2010-12-31 23:59:00"), 1.5, 1, "UK"),
    ("A2", "S1", "mug", 1, ts("2011-01-01 00:00:00"), 1.5, 1, "UK"),
    ("A3", "S2", "pen", 1, ts("2011-12-05 10:00:00"), 2.0, 1, "UK"),
    ("A4", "S2", "pen", 1, ts("2012-01-05 10:00:00"), 2.0, 1, "UK"),
    ("B0", "S1", "mug", -1, ts("2010-11-10 10:00:00"), 1.5, 2, "FR"),
    ("B1", "S1", "mug", 1, ts("2010-12-01 10:00:00"), 1.5, 2, "FR"),
    ("B1", "S1", "mug", 1, ts("2011-02-01 10:00:00"), 1.5, 2, "FR"),
    ("C1", "S3", "bag", 1, ts("2011-01-15 10:00:00"), 0.0, 3, "DE"),
    ("C2", "S3", "bag", 1, ts("2011-02-15 10:00:00"), 4.0, 3, "DE"),
    ("D1", "S1", "mug", 1, ts("2011-02-15 10:00:00"), 1.5, None, "UK"),
    ("E1", "S1", "mug", 1, None, 1.5, 4, "UK"),
    ("b1", "s1", "Mug ", 1, ts("2011-02-01 10:00:00"), 1.5, 2, "FR"),
    ("C9", "S1", "mug", -4, ts("2011-03-01 10:00:00"), 1.5, 2, "FR"),
]

# Invented case reports: a zero denominator, a missing death count, a downward
# correction, a NULL population, a roll-up row and a location with no numbers.
CASE_ROWS = [
    ("Asia", "India", 1000, d("2021-01-01"), 0, 0, 0, 0),
    ("Asia", "India", 1000, d("2021-01-02"), 50, 50, None, 0),
    ("Asia", "India", 1000, d("2021-01-03"), 50, 100, 9, 9),
    ("Asia", "India", 1000, d("2021-01-04"), 300, 400, 100, 91),
    ("Asia", "India", 1000, d("2021-01-05"), -20, 380, 95, -5),
    ("Africa", "INDIAN ISLES", None, d("2021-01-01"), 100, 100, 10, 10),
    ("Europe", "Norway", 500, d("2021-01-01"), None, None, None, None),
    (None, "Asia", 5000, d("2021-01-04"), 300, 400, 100, 91),
]

# Invented dose reports: blanks, a one-dose day, two reports on one day, 64-bit totals.
VACC_ROWS = [
    ("India", d("2021-01-01"), "", None),
    ("India", d("2021-01-02"), "1", 1),
    ("India", d("2021-01-03"), "10", 11),
    ("India", d("2021-01-05"), "2000000000", 2000000011),
    ("India", d("2021-01-05"), "1000000000", 3000000011),
    ("India", d("2021-01-06"), "7", 3000000018),
    ("INDIAN ISLES", d("2021-01-01"), " 5.9 ", 5),
    ("Norway", d("2021-01-01"), "n/a", 9),
    ("India ", d("2021-01-06"), "70", None),
]


def retail_df(spark, rows=None):
    return spark.createDataFrame(RETAIL_ROWS if rows is None else rows, INVOICE_LINES)


def cases_df(spark, rows=None):
    return spark.createDataFrame(CASE_ROWS if rows is None else rows, CASE_REPORTS)


def vacc_df(spark, rows=None):
    return spark.createDataFrame(VACC_ROWS if rows is None else rows, VACCINATION_REPORTS)
