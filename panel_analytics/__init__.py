"""Spark-native analytics for shop transaction logs and daily epidemic reports.

Two families of jobs share one set of building blocks:

* retail: clean an invoice-line export, audit the cleaning, and measure monthly
  customer cohorts and how many of their customers come back (the retention matrix);
* epidemic: fatality and infection rates, peaks, global totals, running vaccination
  totals and report validation over daily case and dose reports.

Every job is a function from DataFrames to a DataFrame built from built-in Spark
operators, so Catalyst prunes columns, pushes filters into the Parquet scan and
plans joins and aggregations for the cluster it runs on.
"""

__version__ = "0.1.0"
