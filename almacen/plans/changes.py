"""Changes over the years: what moved revenue, and what the catalogue said before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def revenue_change_drivers(fact: DataFrame, products: DataFrame, first_year: int = 2000, last_year: int = 2024) -> DataFrame:
    """Each category's revenue beside that of the year before, and what the difference comes from.

    For a product sold in both years, more or fewer units at the earlier average price are the volume
    effect and the rest is the price effect. Revenue of products sold in only one of the two years is
    the range effect. The three add up to the difference. Lines are summed by product and year before
    anything else; each sum then counts once for its own year and once as the next year's past.
    """
    dated = fact.where(F.col("line_total").isNotNull() & F.col("order_date_key").between(first_year * 10000 + 101, last_year * 10000 + 1231))
    sold = dated.groupBy("product_id", F.floor(F.col("order_date_key") / 10000).cast("int").alias("sold_in")).agg(
        F.sum("line_total").alias("total"), F.sum("quantity").alias("units")
    )
    named = sold.join(products.select("product_id", "category_name"), "product_id")
    own = F.struct(F.col("sold_in").alias("year"), F.col("total").alias("r1"), F.col("units").alias("q1"), F.lit(None).alias("r0"), F.lit(None).alias("q0"))
    past = F.struct((F.col("sold_in") + 1).alias("year"), F.lit(None).alias("r1"), F.lit(None).alias("q1"), F.col("total").alias("r0"), F.col("units").alias("q0"))
    sums = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("r1", "q1", "r0", "q0")}
    products_by_year = (
        named.select("category_name", "product_id", F.inline(F.array(own, past)))
        .where(F.col("year").between(first_year + 1, last_year))
        .groupBy("category_name", "product_id", "year")
        .agg(*sums.values())
    )
    both = (F.col("q1") > 0) & (F.col("q0") > 0)
    r1, r0 = F.col("r1").cast("double"), F.col("r0").cast("double")
    none = F.lit(0.0)
    money = "decimal(38,3)"
    return products_by_year.groupBy("category_name", "year").agg(
        F.sum("r0").cast(money).alias("previous_revenue"),
        F.sum("r1").cast(money).alias("revenue"),
        F.sum(F.when(both, (F.col("q1") - F.col("q0")) * r0 / F.col("q0")).otherwise(none)).alias("volume_effect"),
        F.sum(F.when(both, r1 - F.col("q1") * r0 / F.col("q0")).otherwise(none)).alias("price_effect"),
        F.sum(F.when(both, F.lit(0)).otherwise(F.col("r1") - F.col("r0"))).cast(money).alias("range_effect"),
    )


def with_delivery(history: DataFrame, delivered: DataFrame, day: str) -> DataFrame:
    """``history`` after the rows of ``delivered`` replaced the current ones on ``day``.

    History rows hold the columns of ``delivered`` and the period ``valid_from`` up to, but without,
    ``valid_to`` (null while current). Rows that stay the same keep their period, nulls being equal to
    nulls; the others end, and new ones begin. Equal rows of a delivery count once.
    """
    values, at = delivered.columns, F.lit(day).cast("date")
    current = history.where("valid_to IS NULL").select(*values, "valid_from", F.lit(False).alias("stays"))
    now = delivered.select(*values, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("stays"))
    met = current.unionByName(now).groupBy(*values).agg(F.min("valid_from").alias("valid_from"), F.max("stays").alias("stays"))
    periods = met.select(*values, F.coalesce("valid_from", at).alias("valid_from"), F.when(~F.col("stays"), at).alias("valid_to"))
    return history.where("valid_to IS NOT NULL").unionByName(periods)
