"""The no-show model is scored on tickets of later shows it never saw in training."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marquee.plans import no_show
from marquee.sources.tables import read_table


def test_held_out_auc(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    scores = no_show.no_show_scores(spark, base)
    labels = read_table(spark, base, "app_tickets").select(
        F.col("id").alias("ticketId"), F.col("firstScanned").isNotNull().cast("double").alias("label"))
    joined = scores.join(labels, "ticketId")
    assert scores.count() == joined.count() > 0
    assert scores.where((F.col("p_scanned") < 0) | (F.col("p_scanned") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_scanned", labelCol="label").evaluate(joined)
    assert auc >= 0.6
