"""Where the revenue comes from: customers and products."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.ranking import with_global_rank
from tillflow.operators.scans import chunked_running

#: Products whose revenue one task adds up in order.
CHUNK = 10_000


def customer_spending(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """What each customer spent, how often, when last and mostly where.

    Customers who bought nothing have a row, and so have buyers who are not among the
    ``customers``.  Sales without a client take no part.
    """
    # Sums by client and store come first, so that a client with very many baskets is no burden.
    in_store = sales.where("client_id is not null").groupBy("client_id", "retail_id").agg(
        F.count("*").alias("n"), F.sum("total_cost").alias("spent"), F.max(F.coalesce("date", "arrival")).alias("last"))
    bought = in_store.groupBy("client_id").agg(
        F.sum("n").alias("baskets"), F.sum("spent").alias("spent"), F.max("last").alias("last_purchase"),
        F.min_by("retail_id", F.struct(-F.col("n"), "retail_id")).alias("main_store"))
    cards = customers.where("client_id is not null").groupBy("client_id").agg(F.max("loyalty_card").alias("loyalty_card"))
    return cards.join(bought, "client_id", "full").select(
        "client_id", "loyalty_card", F.coalesce("baskets", F.lit(0)).cast("long").alias("baskets"),
        F.coalesce("spent", F.lit(0)).cast("decimal(22,2)").alias("total_spent"), "last_purchase", "main_store")


def abc_products(sales: DataFrame, range_: DataFrame, a: float = 80, b: float = 95) -> DataFrame:
    """Products by falling revenue, in class A up to ``a`` percent of it, B up to ``b`` percent, else C.

    The product that crosses a limit belongs to the better class; one without revenue is
    in class C.  ``range_`` names products (``upc``) that count even if never sold.
    """
    sold = sales.select(F.explode("shopping_list").alias("line")).groupBy("line.upc").agg(
        F.sum(F.col("line.quantity") * F.col("line.price")).alias("revenue"))
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue")
    products = range_.select("upc").distinct().join(sold, "upc", "full").where("upc is not null").select("upc", revenue)
    ranked = with_global_rank(products, [F.desc("revenue"), F.col("upc")], "place")
    total = ranked.agg(F.sum("revenue")).first()[0] or Decimal(0)
    summed = chunked_running(ranked, [], ["place"], F.floor(F.col("place") / CHUNK), {"ahead": ("sum", F.col("revenue"), False)}) \
        .withColumn("ahead", F.col("ahead").cast("decimal(28,2)"))
    below = lambda percent: F.col("ahead") < F.lit(total * Decimal(str(percent)) / 100)
    share = (F.col("ahead") + F.col("revenue")).cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return summed.select(
        "upc", "revenue", (F.col("place") + 1).alias("position"), share.alias("share"),
        F.when(F.col("revenue") <= 0, "C").when(below(a), "A").when(below(b), "B").otherwise("C").alias("abc_class"))
