"""Revenue forecasts from the monthly sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import lookup_join

#: Months of history from which on every calendar month has the three years a trend needs.
TREND_MONTHS = 36


def forecast_revenue(fact: DataFrame, products: DataFrame, from_month: str) -> DataFrame:
    """Each category's expected revenue in the twelve months from ``from_month`` on.

    Only sales before that day count. Every calendar month has its own straight line over
    the years, so a trend and a season that scales it go on together. A history under three
    years repeats its last year, and one under a year its average month. A forecast is never
    negative.
    """
    start = F.to_date(F.lit(from_month))
    month = F.trunc("order_date", "month")
    # Counted back from the first forecast month, which is 0.
    back = ((F.year(start) - F.year(month)) * 12 + F.month(start) - F.month(month)).alias("back")
    sold = (
        fact.where(F.col("product_key").isNotNull() & (F.col("order_date") < start))
        .groupBy("product_key", back)
        .agg(F.sum("sales").alias("sales"))
    )
    categories = products.select(F.col("product_key").alias("sold_key"), "category")
    monthly = (
        lookup_join(sold, categories, F.col("product_key"), F.col("sold_key"), "inner")
        .groupBy("category", "back")
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).alias("sales"))
    )
    # A category has one entry a month, so its history is a short list.
    histories = monthly.groupBy("category").agg(
        F.max("back").alias("months"), F.map_from_entries(F.collect_list(F.struct("back", "sales"))).alias("known")
    )
    filled = histories.select(
        "category", "months", "known", F.explode(F.sequence(F.lit(1), F.greatest("months", F.lit(12)))).alias("back")
    ).select(
        "category",
        "months",
        "back",
        F.pmod(-F.col("back"), F.lit(12)).alias("ahead"),
        F.when(F.col("back") <= F.col("months"), F.coalesce(F.col("known")[F.col("back")], F.lit(0))).alias("sales"),
    )
    years_back = (F.col("back") + F.col("ahead")) / 12
    ahead = filled.groupBy("category", "months", "ahead").agg(
        F.regr_intercept("sales", -years_back).alias("trend"),
        F.coalesce(F.max(F.when(F.col("back") <= 12, F.col("sales"))), F.lit(0)).alias("last_year_sales"),
        F.sum("sales").alias("total"),
    )
    average = F.sum("total").over(Window.partitionBy("category")) / F.col("months")
    expected = (
        F.when(F.col("months") >= TREND_MONTHS, F.col("trend"))
        .when(F.col("months") >= 12, F.col("last_year_sales"))
        .otherwise(average)
    )
    return ahead.select(
        "category",
        F.add_months(start, F.col("ahead")).alias("month"),
        "last_year_sales",
        F.greatest(expected.cast("double"), F.lit(0.0)).alias("forecast"),
    )
