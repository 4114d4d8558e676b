"""Held-out quality of the two classifiers (rows from 2024-01-01 on)."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlake import jobs
from marketlake.plans.lake import RawLake


@pytest.fixture(scope="module")
def medium(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _auc(scored, truth, score_col, key):
    joined = scored.join(truth, key)
    assert joined.count() == scored.count() > 0
    assert joined.where(F.col(score_col).between(0, 1)).count() == joined.count()
    return BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="y").evaluate(joined)


def test_late_delivery_auc(spark, medium):
    lake = RawLake(spark, medium)
    truth = lake.purchases().where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
        & (F.col("order_purchase_timestamp") >= F.lit("2024-01-01").cast("timestamp_ntz"))
    ).select("order_id", (F.col("order_delivered_customer_date")
                          > F.col("order_estimated_delivery_date")).cast("double").alias("y"))
    scored = jobs.late_delivery_classifier(spark, medium)
    assert scored.count() == truth.count()
    assert _auc(scored, truth, "p_late", "order_id") >= 0.80


def test_low_review_auc(spark, medium):
    lake = RawLake(spark, medium)
    truth = lake.reviews().where(
        F.col("review_score").isNotNull()
        & (F.col("review_creation_date") >= F.lit("2024-01-01").cast("timestamp_ntz"))
    ).select("review_id", (F.col("review_score") <= 2).cast("double").alias("y"))
    scored = jobs.review_score_classifier(spark, medium)
    assert scored.count() == truth.count()
    assert _auc(scored, truth, "p_low", "review_id") >= 0.75


def test_classifier_scores_in_a_session_that_observed_a_write(spark, small):
    jobs.clean_layer(spark, small).collect()  # counts dropped rows with observations
    assert jobs.late_delivery_classifier(spark, small).collect()
