"""Models trained with Spark ML on the clean tables: two classifiers and freight quotes.

All split by time (train before a cut date, score from it on), build their
features with DataFrame expressions and are trained with distributed passes
over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlake.plans.geo import haversine_km
from marketlake.session import materialize, stored_model

CUT = "2024-01-01 00:00:00"
DAY_HOURS = 24.0


def _materialize(rows: DataFrame) -> DataFrame:
    """Write the feature table to the shared checkpoint folder once.

    Fitting makes many passes (indexers, scaler, solver iterations); each
    then reads the stored features instead of re-running the joins, and a
    lost executor re-reads them instead of recomputing the lineage.
    """
    return materialize(rows, "model-features")


def _fit_and_score(train: DataFrame, test: DataFrame, numeric: list[str],
                   categorical: list[str], label: str, id_col: str, out_col: str,
                   text: str | None = None, reg: float = 0.01) -> DataFrame:
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import (HashingTF, OneHotEncoder, RegexTokenizer, StandardScaler,
                                    StringIndexer, VectorAssembler)
    from pyspark.ml.functions import vector_to_array

    stages, inputs = [], []
    num = VectorAssembler(inputCols=numeric, outputCol="_num", handleInvalid="keep")
    stages += [num, StandardScaler(inputCol="_num", outputCol="_num_s")]
    inputs.append("_num_s")
    for c in categorical:
        stages += [StringIndexer(inputCol=c, outputCol=f"_{c}_i", handleInvalid="keep"),
                   OneHotEncoder(inputCol=f"_{c}_i", outputCol=f"_{c}_v", handleInvalid="keep")]
        inputs.append(f"_{c}_v")
    if text is not None:
        stages += [RegexTokenizer(inputCol=text, outputCol="_tokens", pattern="[^\\p{L}]+"),
                   HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=1 << 14)]
        inputs.append("_tf")
    stages += [VectorAssembler(inputCols=inputs, outputCol="_features"),
               LogisticRegression(featuresCol="_features", labelCol=label, regParam=reg,
                                  elasticNetParam=0.0, maxIter=30)]
    model = stored_model(train.sparkSession, Pipeline(stages=stages).fit(train), "classifier")
    return model.transform(test).select(
        id_col, vector_to_array("probability")[1].alias(out_col))


def delivery_features(purchases: DataFrame, sales: DataFrame,
                      order_customers: DataFrame) -> DataFrame:
    """Facts known when a delivered purchase is placed, with its late label.

    Promised lead time, calendar position, basket size and value, freight,
    merchants, buyer and merchant states and whether they are the same;
    never carrier or delivery times.
    """
    delivered = purchases.where(
        (F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull())
    basket = sales.groupBy("order_id").agg(
        F.sum("quantity").cast("double").alias("units"),
        F.sum("line_total").alias("items_total"),
        F.sum("freight_total").alias("freight"),
        F.count_distinct("seller_id").cast("double").alias("sellers"),
        F.max("product_weight_g").cast("double").alias("weight"),
        F.min("seller_state").alias("seller_state"))
    places = order_customers.select("order_id", "customer_state")
    return (delivered.join(basket, "order_id", "left").join(places, "order_id", "left")
            .select(
                "order_id", "order_purchase_timestamp",
                (F.expr("timestampdiff(HOUR, order_purchase_timestamp, "
                        "order_estimated_delivery_date)") / DAY_HOURS).alias("lead_days"),
                F.month("order_purchase_timestamp").cast("double").alias("month"),
                F.dayofweek("order_purchase_timestamp").cast("double").alias("weekday"),
                F.hour("order_purchase_timestamp").cast("double").alias("hour"),
                "units", "items_total", "freight", "sellers", "weight",
                F.col("customer_state").eqNullSafe(F.col("seller_state")).cast("double")
                .alias("same_state"),
                F.coalesce("customer_state", F.lit("?")).alias("customer_state"),
                F.coalesce("seller_state", F.lit("?")).alias("seller_state"),
                (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
                .cast("double").alias("late")))


def late_delivery_classifier(purchases: DataFrame, sales: DataFrame,
                             order_customers: DataFrame, cut: str = CUT) -> DataFrame:
    """Probability that each delivered purchase from ``cut`` on arrives late."""
    rows = delivery_features(purchases, sales, order_customers)
    numeric = ["lead_days", "month", "weekday", "hour", "units", "items_total", "freight",
               "sellers", "weight", "same_state"]
    rows = _materialize(rows.fillna(0.0, subset=numeric))
    cut_time = F.lit(cut).cast("timestamp_ntz")
    train = rows.where(F.col("order_purchase_timestamp") < cut_time)
    test = rows.where(F.col("order_purchase_timestamp") >= cut_time)
    return _fit_and_score(train, test, numeric, ["customer_state", "seller_state"], "late",
                          "order_id", "p_late")


def review_features(reviews: DataFrame, purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Scored reviews with delivery outcome, basket facts and comment text."""
    basket = sales.groupBy("order_id").agg(
        F.sum("line_total").alias("items_total"), F.sum("freight_total").alias("freight"),
        F.sum("quantity").cast("double").alias("units"))
    joined = (reviews.where(F.col("review_score").isNotNull())
              .join(purchases.select("order_id", "order_status", "order_delivered_customer_date",
                                     "order_estimated_delivery_date",
                                     "order_purchase_timestamp"), "order_id", "left")
              .join(basket, "order_id", "left"))
    late_days = F.expr("timestampdiff(HOUR, order_estimated_delivery_date, "
                       "order_delivered_customer_date)") / DAY_HOURS
    wait_days = F.expr("timestampdiff(HOUR, order_purchase_timestamp, "
                       "coalesce(order_delivered_customer_date, review_creation_date))") / DAY_HOURS
    return joined.select(
        "review_id", "review_creation_date",
        F.coalesce(late_days, F.lit(0.0)).alias("late_days"),
        F.greatest(F.coalesce(late_days, F.lit(0.0)), F.lit(0.0)).alias("late_pos"),
        F.col("order_delivered_customer_date").isNull().cast("double").alias("undelivered"),
        F.coalesce(wait_days, F.lit(0.0)).alias("wait_days"),
        F.col("review_comment_message").isNotNull().cast("double").alias("has_message"),
        F.coalesce("items_total", F.lit(0.0)).alias("items_total"),
        F.coalesce("freight", F.lit(0.0)).alias("freight"),
        F.coalesce("units", F.lit(0.0)).alias("units"),
        F.coalesce("order_status", F.lit("?")).alias("order_status"),
        F.lower(F.concat_ws(" ", "review_comment_title", "review_comment_message")).alias("text"),
        (F.col("review_score") <= 2).cast("double").alias("low"))


def review_score_classifier(reviews: DataFrame, purchases: DataFrame, sales: DataFrame,
                            cut: str = CUT) -> DataFrame:
    """Probability that each review created from ``cut`` on has a low score (1 or 2)."""
    rows = _materialize(review_features(reviews, purchases, sales))
    numeric = ["late_days", "late_pos", "undelivered", "wait_days", "has_message",
               "items_total", "freight", "units"]
    cut_time = F.lit(cut).cast("timestamp_ntz")
    train = rows.where(F.col("review_creation_date") < cut_time)
    test = rows.where(F.col("review_creation_date") >= cut_time)
    return _fit_and_score(train, test, numeric, ["order_status"], "low", "review_id", "p_low",
                          text="text")


def freight_features(sales: DataFrame, order_customers: DataFrame, merchants: DataFrame, geo: DataFrame) -> DataFrame:
    """What is known of a sold line before checkout, beside the freight to learn.

    Sizes and distances enter as logarithms, as freight follows their ratios;
    missing ones become 0, which no real size has.
    """
    def point(prefix: str, name: str) -> DataFrame:
        return geo.select(F.col("geolocation_zip_code_prefix").alias(prefix), F.col("geolocation_lat").alias(f"{name}_lat"),
                          F.col("geolocation_lng").alias(f"{name}_lng"))

    buyers = (order_customers.select("order_id", "customer_zip_code_prefix")
              .join(point("customer_zip_code_prefix", "buyer"), "customer_zip_code_prefix", "left"))
    sellers = (merchants.select("seller_id", "seller_zip_code_prefix")
               .join(point("seller_zip_code_prefix", "seller"), "seller_zip_code_prefix", "left"))
    rows = (sales.where(F.col("order_purchase_timestamp").isNotNull() & (F.col("freight_total") > 0))
            .join(buyers, "order_id", "left").join(sellers, "seller_id", "left"))
    log = lambda c: F.coalesce(F.log1p(F.greatest(c, F.lit(0)).cast("double")), F.lit(0.0))
    volume = F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")
    return rows.select(
        "order_id", "product_id", "seller_id", "order_purchase_timestamp", "freight_total",
        F.log("freight_total").alias("log_freight"), log(F.greatest("quantity", F.lit(1))).alias("units"),
        log(F.col("unit_price")).alias("price"), log(F.col("product_weight_g")).alias("weight"), log(volume).alias("volume"),
        log(haversine_km("buyer_lat", "buyer_lng", "seller_lat", "seller_lng")).alias("distance"),
        F.col("customer_state").eqNullSafe(F.col("seller_state")).cast("double").alias("same_state"),
        F.coalesce("buyer_lat", F.lit(0.0)).alias("buyer_lat"), F.coalesce("buyer_lng", F.lit(0.0)).alias("buyer_lng"))


def freight_quotes(sales: DataFrame, order_customers: DataFrame, merchants: DataFrame, geo: DataFrame,
                   cut: str = CUT) -> DataFrame:
    """A quote for the freight of each line sold from ``cut`` on, learned from the lines before it.

    Boosted trees learn the logarithm of the freight, so a quote is never
    negative and lies near the middle of comparable freights, not at their
    mean, which few dear ones lift.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    rows = _materialize(freight_features(sales, order_customers, merchants, geo))
    inputs = ["units", "price", "weight", "volume", "distance", "same_state", "buyer_lat", "buyer_lng"]
    before = F.col("order_purchase_timestamp") < F.lit(cut).cast("timestamp_ntz")
    train, test = rows.where(before), rows.where(~before)
    trees = GBTRegressor(featuresCol="_features", labelCol="log_freight", predictionCol="_log", maxIter=20, maxDepth=4,
                         stepSize=0.2, seed=7, cacheNodeIds=False)
    stages = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="_features"), trees])
    model = stored_model(rows.sparkSession, stages.fit(train), "freight-model")
    return model.transform(test).select("order_id", "product_id", "seller_id", F.exp("_log").alias("freight_quote"))
