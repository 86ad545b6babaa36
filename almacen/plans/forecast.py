"""Forecast of monthly revenue by category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almacen.sources.writers import kept

# Years that tell the season, and how far a month's share is trusted: single large orders move it.
SEASON_YEARS, SEASON_WEIGHT = 5, 0.5


def sales_forecast_by_category(monthly: DataFrame, year: int = 2024) -> DataFrame:
    """Expected revenue of every category sold before ``year`` in each of its months, beside the
    actual revenue, from ``monthly`` revenue by category. Later revenue changes no forecast.

    A category is expected to sell as much as in the year before. Months differ by their share of
    a year's revenue over all categories, since most categories sell too little to show a season of
    their own.
    """
    monthly = kept(monthly.select("category_name", "year", "month", "revenue"))
    history = monthly.where(F.col("year") < year)
    of_year = F.sum("revenue").over(Window.partitionBy("year"))
    shares = history.where(F.col("year") >= year - SEASON_YEARS).groupBy("year", "month").agg(F.sum("revenue").alias("revenue"))
    shares = shares.withColumn("share", F.when(of_year > 0, F.col("revenue") / of_year))
    n_years = shares.where("share IS NOT NULL").select("year").distinct().count()
    season = shares.groupBy("month").agg((1 + SEASON_WEIGHT * (12 * F.sum("share") / F.lit(max(n_years, 1)) - 1)).cast("double").alias("season"))
    last_year = F.sum(F.when(F.col("year") == year - 1, F.col("revenue")))
    level = history.groupBy("category_name").agg((F.coalesce(last_year, F.lit(0)) / 12).cast("double").alias("level"))
    months = level.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))).join(F.broadcast(season), "month", "left")
    actual = monthly.where(F.col("year") == year).select(
        F.col("category_name").alias("sold"), F.col("month").alias("at"), F.col("revenue").cast("decimal(38,3)").alias("actual_revenue")
    )
    same = F.col("category_name").eqNullSafe(F.col("sold")) & (F.col("month") == F.col("at"))
    return months.join(actual, same, "left").select(
        "category_name",
        F.lit(year).alias("year"),
        "month",
        (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast"),
        "actual_revenue",
    )
