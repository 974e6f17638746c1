"""Who comes back: a logistic model of buying again within three months.

Customers are looked at once a calendar month, from their first purchase to the
latest month in the data, whether or not they bought in it. The label of such a
row is whether they buy in one of the next three months. Rows of the last three
months have no label yet; those of the very last one are scored, so every score
is about the same three months to come. Features describe the customer as of the
row's month: tenure, active months so far and their share, spend so far, spend
and lines of the last active month, and the months since.

Training uses Spark ML's distributed logistic regression; features are built
with windows over each customer's months, which are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panel_analytics.functions import month_index
from panel_analytics.plans.cohorts import customer_months
from panel_analytics.plans.retail import revenue
from panel_analytics.sources.sinks import write_table

HORIZON_MONTHS = 3
FEATURES = [
    "tenure_months",
    "active_months",
    "active_share",
    "log_spend_to_date",
    "log_month_spend",
    "month_lines",
    "months_since_purchase",
]


def customer_month_features(clean: DataFrame) -> DataFrame:
    """One row per customer and ``month`` since their first purchase, with features and label."""
    active = customer_months(
        clean.where(F.col("invoice_date").isNotNull()),
        F.sum(revenue()).alias("month_spend"),
        F.count(F.lit(1)).alias("month_lines"),
    )
    by_customer = Window.partitionBy("customer_id").orderBy("order_month")
    to_date = by_customer.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = active.agg(F.max("order_month")).scalar()
    states = active.select(
        "customer_id",
        "cohort_date",
        "order_month",
        F.count(F.lit(1)).over(to_date).cast("double").alias("active_months"),
        F.log1p(F.sum("month_spend").over(to_date)).alias("log_spend_to_date"),
        F.log1p("month_spend").alias("log_month_spend"),
        F.col("month_lines").cast("double").alias("month_lines"),
        F.lead("order_month").over(by_customer).alias("next_month"),
    )
    # What is known of a customer holds until they buy again.
    until = F.coalesce(F.add_months("next_month", -1), latest)
    months = F.sequence("order_month", until, F.expr("INTERVAL 1 MONTH"))
    tenure = month_index("cohort_date", "month") - 1
    returns = month_index("month", "next_month") - 1 <= HORIZON_MONTHS
    return states.withColumn("month", F.explode(months)).select(
        "customer_id",
        "cohort_date",
        "month",
        F.col("order_month").alias("last_active_month"),
        tenure.cast("double").alias("tenure_months"),
        "active_months",
        (F.col("active_months") / (tenure + 1)).alias("active_share"),
        "log_spend_to_date",
        "log_month_spend",
        "month_lines",
        (month_index("order_month", "month") - 1).cast("double").alias("months_since_purchase"),
        F.coalesce(returns, F.lit(False)).cast("double").alias("label"),
    )


def labelled(features: DataFrame, last_month) -> DataFrame:
    """Rows whose three-month label window lies inside the observed span."""
    return features.where(F.add_months("month", HORIZON_MONTHS) <= F.lit(last_month))


def fit_return_model(train: DataFrame, reg: float = 0.01):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50)
    return Pipeline(stages=[assembler, scaler, lr]).fit(train)


def score(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn(
        "return_probability", vector_to_array("probability")[1]
    )


def customer_return_scores(clean: DataFrame, folder: str) -> DataFrame:
    """Every customer's chance of buying in the three months after the latest one in the data.

    NULL for everybody if the history is too short to show both customers who came
    back and customers who didn't. Customers without a dated purchase have no row.
    """
    features = write_table(customer_month_features(clean), f"{folder.rstrip('/')}/customer_months")
    last_month = features.agg(F.max("month")).first()[0]
    known = labelled(features, last_month)
    latest = features.where(F.col("month") == F.lit(last_month))
    if known.agg(F.count_distinct("label")).first()[0] == 2:
        scored = score(fit_return_model(known), latest)
    else:
        scored = latest.withColumn("return_probability", F.lit(None).cast("double"))
    return scored.select(
        "customer_id",
        "cohort_date",
        "last_active_month",
        "active_months",
        "tenure_months",
        "months_since_purchase",
        "return_probability",
    )
