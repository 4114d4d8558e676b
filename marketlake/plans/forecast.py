"""Monthly sales forecast from the monthly history."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from marketlake.plans.reports import sales_by_month
from marketlake.session import materialize


def _features(df: DataFrame) -> DataFrame:
    idx = (F.substring("year_month", 1, 4).cast("int") * 12
           + F.substring("year_month", 6, 2).cast("int") - 1)
    angle = F.lit(2 * 3.141592653589793 / 12) * (idx % 12)
    return df.withColumns({"t": idx.cast("double"), "s1": F.sin(angle), "c1": F.cos(angle)})


def monthly_sales_forecast(sales: DataFrame, horizon: int = 3) -> DataFrame:
    """Fit trend plus yearly seasonality to monthly sales and extend it.

    The monthly table has one row per month and is stored before fitting, so
    the fit is cheap at any data size and sales is built once.  Output: every history month with its actual and fitted
    sales, then ``horizon`` future months with the forecast only.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    history = _features(materialize(
        sales_by_month(sales).where(F.col("year_month").isNotNull())
        .select("year_month", "total_sales"), "monthly-sales"))
    assembler = VectorAssembler(inputCols=["t", "s1", "c1"], outputCol="_x")
    model = LinearRegression(featuresCol="_x", labelCol="total_sales",
                             predictionCol="forecast_sales").fit(assembler.transform(history))
    last = history.agg(F.max("year_month").alias("_last"))
    future = last.select(F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_ahead"),
                         "_last").select(
        F.date_format(F.add_months(F.to_date(F.concat("_last", F.lit("-01"))),
                                   F.col("_ahead")), "yyyy-MM").alias("year_month"),
        F.lit(None).cast("double").alias("total_sales"))
    rows = _features(history.select("year_month", "total_sales").unionByName(future))
    return (model.transform(assembler.transform(rows))
            .select("year_month", "total_sales", "forecast_sales",
                    F.when(F.col("total_sales").isNull(), "forecast").otherwise("history")
                    .alias("kind"))
            .orderBy("year_month"))
