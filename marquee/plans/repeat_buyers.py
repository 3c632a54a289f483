"""Repeat-buyer model: which buyers order again within half a year.

A buyer is described by the orders placed before a day: how many and how recent they are, their size, spend,
promotions and channels.  The model learns from how buyers known at earlier days went on to order in the half-year
after each, all of it before the day from which buyers are scored, so a forecast uses nothing from its own future.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import stored
from marquee.sources.tables import read_tables

SCORED_FROM = "2022-07-01"
#: Days whose following half-year is known by then.
LEARNED_FROM = ("2021-07-01", "2021-10-01", "2022-01-01")
RECENT_DAYS = (30, 90, 180, 365)


def dated_orders(t: dict[str, DataFrame], before: str) -> DataFrame:
    """Each buyer's orders before a day, with the number, price and promotions of their items."""
    promotions = t["app_order_promotion_references"].groupBy(F.col("orderItemId").alias("no")).agg(F.count("*").alias("promotions"))
    items = t["app_order_items"].join(promotions, "no", "left").groupBy("orderId").agg(
        F.count("*").alias("items"), F.sum("singleAmount").alias("cents"), F.sum("promotions").alias("promotions"))
    orders = t["app_orders"].where("contactId IS NOT NULL").where(F.col("orderDate") < F.lit(before).cast("timestamp_ntz"))
    return orders.select(F.col("no").alias("orderId"), "contactId", "orderDate", F.lower(F.trim("channel")).alias("channel")).join(
        items, "orderId", "left").fillna(0, ["items", "cents", "promotions"])


def buyers_on(orders: DataFrame, day: str) -> DataFrame:
    """One row per buyer known before a day: what the orders until then tell, and whether one follows within half a year."""
    start = F.lit(day).cast("timestamp_ntz")
    known, age = F.col("orderDate") < start, F.datediff(start, "orderDate")
    follows = ~known & (F.col("orderDate") < start + F.expr("INTERVAL 6 MONTHS"))

    def total(value):
        return F.sum(F.when(known, value).otherwise(0)).cast("double")

    recent = [F.log1p(total((age <= days).cast("int"))).alias(f"last{days}") for days in RECENT_DAYS]
    return orders.groupBy("contactId").agg(
        F.max(follows).cast("double").alias("returns"), F.log1p(total(F.lit(1))).alias("orders"), *recent,
        F.log1p(F.min(F.when(known, age))).alias("sinceLast"), F.log1p(F.max(F.when(known, age))).alias("sinceFirst"),
        F.log1p(total(F.col("items"))).alias("items"), F.log1p(F.greatest(total(F.col("cents")), F.lit(0.0))).alias("spend"),
        F.log1p(total(F.col("promotions"))).alias("promotions"), F.log1p(total((F.col("channel") == "app").cast("int"))).alias("byApp"),
    ).where("orders > 0").fillna(0.0)


def repeat_buyer_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every buyer known by July 2022 with the chance of ordering again in the half-year from then on."""
    t = read_tables(spark, base_dir, ("app_orders", "app_order_items", "app_order_promotion_references"))
    orders = stored(dated_orders(t, SCORED_FROM), "buyer-orders")
    past = stored(reduce(DataFrame.unionByName, (buyers_on(orders, day) for day in LEARNED_FROM)), "past-buyers")
    now = buyers_on(orders, SCORED_FROM).drop("returns")
    if past.select("returns").distinct().count() < 2:  # nothing to learn from: all have the same chance
        return now.select("contactId", F.lit(0.5).alias("p_returns"))
    features = [name for name in now.columns if name != "contactId"]
    model = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"),
                             LogisticRegression(labelCol="returns", regParam=0.001)]).fit(past)
    return model.transform(now).select("contactId", vector_to_array("probability")[1].alias("p_returns"))
