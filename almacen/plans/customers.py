"""What customers buy, for marketing: scores, products bought together and survey answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almacen.functions.columns import lenient_int
from almacen.operators.ranks import score, score_steps
from almacen.plans import bronze, silver
from almacen.plans.history import NEVER_SHIPPED_STATUSES, order_header_latest_versions, order_line_latest_versions
from almacen.sources.writers import kept

# Products of one order that meet in one row group when pairs are counted.
BASKET_PART = 256

# Half-years before the estimate that show how often customers came back; the number of orders from
# which on customers are taken as alike; and how many customers of average habits each group gets added,
# so that small groups don't claim certainty.
PAST_HALF_YEARS, ALIKE_FROM, AVERAGE_CUSTOMERS = 3, 15, 10


def customer_rfm_scores(raw_lines: DataFrame, raw_headers: DataFrame, accounts: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Buying customers with days since their last order, orders and revenue before ``as_of``, each
    also as a score from 1 to 5: equal values score alike, and a score says how many fifths of all
    customers do worse. Only customers with an account count."""
    totals = silver.order_totals(bronze.bronze_order_line(order_line_latest_versions(raw_lines)))
    orders = silver.order_fact(totals, bronze.bronze_order_header(order_header_latest_versions(raw_headers)))
    ordered = F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd")
    counted = orders.where((F.col("order_date_key") >= 20000101) & (ordered < F.to_date(F.lit(as_of))) & ~F.col("customer_id").isin(-1, -2))
    customers = kept(
        counted.groupBy("customer_id")
        .agg(
            F.datediff(F.to_date(F.lit(as_of)), F.max(ordered)).alias("recency_days"),
            F.count("*").alias("orders"),
            F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(38,3)").alias("revenue"),
        )
        .join(accounts.select("customer_id"), "customer_id", "left_semi")
    )
    measures = {"recency_score": -F.col("recency_days"), "frequency_score": F.col("orders"), "revenue_score": F.col("revenue")}
    return customers.withColumns({name: score(value, score_steps(customers, value)) for name, value in measures.items()})


def customer_repurchase_chance(raw_headers: DataFrame, accounts: DataFrame, as_of: str = "2024-07-01", end: str = "2024-12-31") -> DataFrame:
    """The chance that each customer with an order before ``as_of`` orders again within six months, and
    whether they did by ``end``.

    It is the share of customers with as many orders who came back in each of the past half-years.
    Orders from ``as_of`` on change no chance. Rejected and cancelled orders don't count, nor do
    customers without an account.
    """
    headers = bronze.bronze_order_header(order_header_latest_versions(raw_headers))
    day = F.to_date(F.col("order_date_key").cast("string"), "yyyyMMdd")
    placed = headers.where((F.col("order_date_key") >= 20000101) & ~F.coalesce(F.col("status").isin(*NEVER_SHIPPED_STATUSES), F.lit(False)))
    placed = placed.select("customer_id", day.alias("day")).where(F.col("day") <= F.lit(end).cast("date"))
    estimated_on = F.lit(as_of).cast("date")
    halves = []
    for back in range(PAST_HALF_YEARS + 1):
        start = F.add_months(estimated_on, -6 * back)
        after = F.col("day") >= start
        within = after & (F.col("day") < F.add_months(start, 6)) if back else after
        halves.append(F.struct(F.lit(back).alias("back"), F.count_if(~after).alias("orders"), (F.count_if(within) > 0).alias("again")))
    seen = placed.groupBy("customer_id").agg(F.array(*halves).alias("halves")).join(accounts.select("customer_id"), "customer_id", "left_semi")
    seen = kept(seen.select("customer_id", F.inline("halves")).where("orders > 0").withColumn("alike", F.least("orders", F.lit(ALIKE_FROM))))
    past = seen.where("back > 0")
    customers, returned = past.agg(F.count("*"), F.count_if("again")).first()
    average = F.lit(AVERAGE_CUSTOMERS * (returned + 1) / (customers + 2))
    groups = past.groupBy("alike").agg(F.count("*").alias("customers"), F.count_if("again").alias("returned"))  # ALIKE_FROM rows at most
    chance = (F.coalesce("returned", F.lit(0)) + average) / (F.coalesce("customers", F.lit(0)) + AVERAGE_CUSTOMERS)
    return seen.where("back = 0").join(F.broadcast(groups), "alike", "left").select("customer_id", chance.alias("chance"), F.col("again").alias("ordered_again"))


def product_companions(raw_lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the ``k`` products that most orders hold beside it (ties by identifier),
    with the share of its orders and how much that exceeds the companion's share of all orders.

    Lines are folded to the products of an order first. A large order is cut into parts of about
    ``BASKET_PART`` products, and its pairs are counted part by part, so no task gets all of them.
    """
    catalogue = products.select("product_id").distinct()
    held = kept(raw_lines.select("sales_order_id", "product_id").distinct().join(catalogue, "product_id", "left_semi"))
    parts = held.groupBy("sales_order_id").agg(F.ceil(F.count("*") / BASKET_PART).cast("int").alias("parts")).where("parts > 1")
    cut = held.join(parts, "sales_order_id", "left").select(
        "sales_order_id", "product_id", F.coalesce("parts", F.lit(1)).alias("parts"), F.pmod(F.xxhash64("product_id"), F.coalesce("parts", F.lit(1))).cast("int").alias("part")
    )
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = cut.select("sales_order_id", "product_id", F.col("part").alias("a"), every.alias("b"))
    right = cut.select("sales_order_id", F.col("product_id").alias("companion_id"), F.col("part").alias("b"), every.alias("a"))
    pairs = left.join(right, ["sales_order_id", "a", "b"]).where("product_id != companion_id")
    shared = pairs.groupBy("product_id", "companion_id").agg(F.count("*").alias("shared_orders"))
    ranked = shared.withColumn("rank", F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("shared_orders"), "companion_id")))
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    n = held.select("sales_order_id").distinct().count()
    share = F.col("shared_orders") / F.col("orders")
    return (
        ranked.where(F.col("rank") <= k)
        .join(orders, "product_id")
        .join(orders.select(F.col("product_id").alias("companion_id"), F.col("orders").alias("companion_orders")), "companion_id")
        .select("product_id", "rank", "companion_id", "shared_orders", share.alias("share"), (share / (F.col("companion_orders") / F.lit(n))).alias("lift"))
    )


def tagged_answer(text: str, tag: str) -> Column:
    """The text between the first ``<tag>`` and the first ``</tag>`` after it; null without both."""
    opening, closing = F.lit(f"<{tag}>"), F.lit(f"</{tag}>")
    begun = F.instr(text, opening)
    rest = F.substring(F.col(text), begun + F.length(opening), F.length(text))
    ended = F.instr(rest, closing)
    return F.when((begun > 0) & (ended > 0), F.substring(rest, F.lit(1), ended - 1))


def person_survey_answers(persons: DataFrame) -> DataFrame:
    """One row per person with a survey text: its answers as typed columns."""
    return persons.where(F.col("demographics").isNotNull()).select(
        F.col("business_entity_id").alias("person_id"),
        lenient_int(tagged_answer("demographics", "total_purchase")).alias("total_purchase"),
        tagged_answer("demographics", "income").alias("income"),
        lenient_int(tagged_answer("demographics", "children")).try_cast("int").alias("children"),
        tagged_answer("demographics", "commute").alias("commute"),
        tagged_answer("demographics", "remarks").alias("remarks"),
    )
