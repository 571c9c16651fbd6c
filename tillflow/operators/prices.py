"""List prices over time, and what the tills charged compared with them.

A product's price is seen in the stored catalog, at the time of its last update, and in
every capture of the shop's catalog.  It holds until another price is seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.catalog import CAPTURE_ORDER


def price_history(products: DataFrame, priced: DataFrame, captures: DataFrame) -> DataFrame:
    """The periods in which each product's price held; the latest one has no end.

    ``priced`` are the captured entities with a usable unit price.  Of several prices
    at one moment the last captured one counts.  Prices without a product or a time are
    left out.
    """
    stored = products.select("product_id", F.col("updated_at").alias("seen"), "price",
                             F.lit(None).cast(priced.select(F.struct(*CAPTURE_ORDER)).schema[0].dataType).alias("place"))
    captured = priced.join(captures.select("capture_id", "captured_at"), "capture_id").select(
        F.col("id").alias("product_id"), F.col("captured_at").alias("seen"), "price", F.struct(*CAPTURE_ORDER).alias("place"))
    # A null place, that of the stored price, comes before all others.
    moments = stored.union(captured).where("price is not null and product_id is not null and seen is not null") \
        .groupBy("product_id", "seen").agg(F.max_by("price", F.struct("place")).alias("price"))
    in_time = Window.partitionBy("product_id").orderBy("seen")
    changed = ~F.lag("price").over(in_time).eqNullSafe(F.col("price"))
    periods = moments.withColumn("changed", changed.cast("long")).withColumn("period", F.sum("changed").over(in_time)) \
        .groupBy("product_id", "period").agg(F.min("seen").alias("valid_from"), F.first("price").alias("price"),
                                             F.count("*").alias("sightings"))
    following = Window.partitionBy("product_id").orderBy("valid_from")
    return periods.select("product_id", "valid_from", F.lead("valid_from").over(following).alias("valid_to"), "price", "sightings")


def till_price_audit(sales: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """What each store charged for each product, and the list prices at the times of sale.

    Lines without a price take no part; those sold when no list price was known count as
    ``unlisted``.  Of several products with one barcode the one updated last counts.
    """
    lines = sales.select("retail_id", F.coalesce("date", "arrival").alias("sold_at"), F.explode("shopping_list").alias("line")) \
        .select("retail_id", "sold_at", "line.upc", "line.quantity", F.col("line.price").alias("charged")).where("charged is not null")
    product = products.groupBy("upc").agg(F.max_by("product_id", F.struct("updated_at", "product_id")).alias("product_id"))
    prices = product.join(history, "product_id").select(F.col("upc").alias("listed_upc"), "valid_from", "valid_to", "price")
    holds = (F.col("upc") == F.col("listed_upc")) & (F.col("sold_at") >= F.col("valid_from")) \
        & (F.col("valid_to").isNull() | (F.col("sold_at") < F.col("valid_to")))
    listed = F.col("price").isNotNull()
    total = lambda value, condition: F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
    sums = lines.join(prices, holds, "left").groupBy("retail_id", "upc").agg(
        total(F.col("quantity"), listed).cast("long").alias("units"),
        total(F.col("quantity") * F.col("charged"), listed).cast("decimal(22,2)").alias("charged"),
        total(F.col("quantity") * F.col("price"), listed).cast("decimal(22,2)").alias("listed"),
        total(F.col("quantity"), ~listed).cast("long").alias("unlisted"))
    return sums.select("retail_id", "upc", "units", "charged", "listed",
                       (F.col("charged") - F.col("listed")).cast("decimal(22,2)").alias("difference"), "unlisted")
