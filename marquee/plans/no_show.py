"""No-show model: which sold tickets go unused, scored for later shows.

Population: assigned or shipped tickets with at least one order.  The label
is whether the ticket was scanned at entry.  The model trains on tickets of
shows that started before a split date and scores tickets of later shows, so
it is always evaluated on shows it has not seen.  Features come from the
ticket's earliest order (channel, price, free ticket, promotions, order size,
days between order and show) and from the show start time; they are built
with joins and aggregates, and the classifier is Spark ML's distributed
gradient-boosted trees.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.flags import SOLD_STATUSES
from marquee.plans.ticket_mart import live_shows
from marquee.session import shared_dir
from marquee.sources.tables import read_tables

SPLIT_DATE = "2022-01-01 00:00:00"
NUMERIC_FEATURES = ["amount", "free", "promotions", "adjusted", "itemsInOrder", "leadDays", "startHour",
                    "startWeekday", "shipped", "freeSeating", "guest"]


def ticket_features(t: dict[str, DataFrame]) -> DataFrame:
    """One row per population ticket: label, show start and model features."""
    tickets = t["app_tickets"].where(F.col("currentPlace").isin(*SOLD_STATUSES))
    items = t["app_order_items"]
    promos = t["app_order_promotion_references"].groupBy("orderItemId").agg(F.count(F.lit(1)).alias("_promotions"))
    adjusted = t["app_order_item_adjustments"].groupBy("orderItemId").agg(F.count(F.lit(1)).alias("_adjustments"))
    order_size = items.groupBy("orderId").agg(F.count(F.lit(1)).alias("_itemsInOrder"))
    orders = t["app_orders"].select(F.col("no").alias("orderId"), "orderDate", "channel", "contactId")
    linked = (t["app_order_ticket_references"]
              .join(items.select(F.col("no").alias("orderItemId"), "orderId", "singleAmount"), "orderItemId")
              .join(promos, "orderItemId", "left").join(adjusted, "orderItemId", "left")
              .join(order_size, "orderId", "left").join(orders, "orderId"))
    first = linked.groupBy("ticketId").agg(F.min(F.struct(
        "orderDate", "orderId", "orderItemId", "singleAmount", "channel", "contactId", "_promotions", "_adjustments",
        "_itemsInOrder")).alias("_o"))
    shows = live_shows(t["ae_shows"]).where(F.col("startDate").isNotNull())
    rows = (tickets.join(first, tickets["id"] == first["ticketId"])
                   .join(shows, tickets["showId"] == shows["_liveId"]))
    channel = F.regexp_replace(F.lower(F.trim(F.col("_o.channel"))), " ", "_")
    return rows.select(
        F.col("id").alias("ticketId"),
        F.col("startDate"),
        F.col("firstScanned").isNotNull().cast("double").alias("label"),
        F.coalesce(channel, F.lit("unknown")).alias("channel"),
        F.coalesce(F.col("_o.singleAmount"), F.lit(0)).cast("double").alias("amount"),
        (F.coalesce(F.col("_o.singleAmount"), F.lit(0)) == 0).cast("double").alias("free"),
        F.coalesce(F.col("_o._promotions"), F.lit(0)).cast("double").alias("promotions"),
        F.col("_o._adjustments").isNotNull().cast("double").alias("adjusted"),
        F.coalesce(F.col("_o._itemsInOrder"), F.lit(1)).cast("double").alias("itemsInOrder"),
        F.coalesce(F.datediff(F.col("startDate"), F.col("_o.orderDate")), F.lit(0)).cast("double").alias("leadDays"),
        F.hour("startDate").cast("double").alias("startHour"),
        F.dayofweek("startDate").cast("double").alias("startWeekday"),
        (F.col("currentPlace") == "shipped").cast("double").alias("shipped"),
        F.col("row").isNull().cast("double").alias("freeSeating"),
        F.col("_o.contactId").isNull().cast("double").alias("guest"),
    )


def no_show_pipeline(seed: int = 7) -> Pipeline:
    """Channel encoding, feature vector and gradient-boosted trees, as one Spark ML pipeline."""
    return Pipeline(stages=[
        StringIndexer(inputCol="channel", outputCol="channelIndex", handleInvalid="keep"),
        OneHotEncoder(inputCols=["channelIndex"], outputCols=["channelVector"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["channelVector"], outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, seed=seed),
    ])


def score_later_shows(features: DataFrame, split: str = SPLIT_DATE) -> DataFrame:
    """Train on shows before ``split``; return (ticketId, p_scanned) for shows from ``split`` on."""
    cut = F.lit(split).cast("timestamp_ntz")
    train = features.where(F.col("startDate") < cut)
    later = features.where(F.col("startDate") >= cut)
    model = no_show_pipeline().fit(train)
    scored = model.transform(later)
    return scored.select("ticketId", vector_to_array("probability")[1].alias("p_scanned"))


def no_show_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scanned-at-entry probability for sold tickets of shows from 2022 on, trained on earlier shows."""
    shared_dir(spark)
    features = ticket_features(read_tables(spark, base_dir)).checkpoint()
    return score_later_shows(features)
