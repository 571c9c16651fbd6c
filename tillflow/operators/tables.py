"""Lookups and changes on stock and customer tables.

Changes are expressed as new tables (a join to the changes and a choice per
column), never as in-place updates, so every version stays readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.baskets import latest_product_per_upc

STOCK_VIEW = ["retail_id", "upc", "stock_level", "reorder_quantity", "rop", "in_restock",
              "lead_time"]


def inventories_for(stock: DataFrame, retail_ids: list[str] | DataFrame | None = None) -> DataFrame:
    """All stock rows, or those of the given stores; a list of ids reaches the scan as a filter."""
    if retail_ids is None or (isinstance(retail_ids, list) and not retail_ids):
        return stock
    if isinstance(retail_ids, list):
        return stock.where(F.col("retail_id").isin(retail_ids))
    return stock.join(retail_ids.select("retail_id"), "retail_id", "left_semi")


def find_stock_item(stock: DataFrame, keys: DataFrame) -> DataFrame:
    """Stock rows matching the ``(retail_id, upc)`` pairs of ``keys`` exactly."""
    return stock.join(keys.select("retail_id", "upc"), ["retail_id", "upc"], "left_semi")


def set_stock_level(stock: DataFrame, retail_id: str | None = None, upc: str | None = None,
                    quantity: int = 100) -> DataFrame:
    """Overwrite stock_level on rows matching every given filter."""
    match: Column = F.lit(True)
    if retail_id:
        match = match & (F.col("retail_id") == F.lit(retail_id))
    if upc:
        match = match & (F.col("upc") == F.lit(upc))
    new_level = F.when(match, F.lit(quantity).cast("bigint")).otherwise(F.col("stock_level"))
    return stock.withColumn("stock_level", new_level)


def update_rows(stock: DataFrame, products: DataFrame) -> DataFrame:
    """Copy the latest catalog fields of each barcode into the stock rows."""
    fields = ["description", "category", "price", "qty", "price_per_kg"]
    latest = latest_product_per_upc(products).select(
        "upc", *[F.col(f).alias(f"_new_{f}") for f in fields], F.lit(True).alias("_hit"))
    joined = stock.join(latest, "upc", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return joined.select(*[F.when(hit, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
                           if c in fields else F.col(c) for c in stock.columns])


def sold_out_without_order() -> Column:
    """The default deletion condition: stock 0 and no order open."""
    return (F.col("stock_level") == 0) & (F.col("in_restock") == F.lit(False))


def delete_rows(df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Rows for which ``condition`` is not true (false or unknown rows stay)."""
    cond = sold_out_without_order() if condition is None else condition
    return df.where(~F.coalesce(cond, F.lit(False)))


def loyalty_flag(text: Column) -> Column:
    """``True``/``False`` in any letter case; anything else is unknown."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def typed_customers(shoppers: DataFrame) -> DataFrame:
    return shoppers.select("client_id", "name", "surname",
                           loyalty_flag(F.col("loyalty_card")).alias("loyalty_card"))


def list_customers(customers: DataFrame, n: int = 0) -> DataFrame:
    ordered = customers.orderBy("client_id")
    return ordered.limit(n) if n and n > 0 else ordered
