"""Provisioning and table-maintenance jobs: opening stock, lookups and changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.operators import provisioning as prov
from tillflow.operators import tables
from tillflow.plans.catalog import seed_table, store_directory
from tillflow.plans.inputs import Inputs, first_key
from tillflow.session import new_run_folder
from tillflow.sources.tables import Workspace, read_or_empty, table_path

STOCK_VIEW = tables.STOCK_VIEW


def attach_category_bands(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    banded = prov.attach_category_bands(inputs.products, inputs.table("category_bands"))
    return banded.select("product_id", "upc", "category", "min_qty", "max_qty")


def select_assortment(spark: SparkSession, root: str, n: int = 10, random: bool = True,
                      seed: int = 0) -> DataFrame:
    inputs = Inputs(spark, root)
    return prov.select_assortment(inputs.table("stores"), inputs.products, n, random, seed)


def opening_stock(spark: SparkSession, root: str, scale_factor: int = 1,
                  seed: int = 0) -> DataFrame:
    inputs = Inputs(spark, root)
    assortment = prov.select_assortment(inputs.table("stores"), inputs.products, 10, True, seed)
    return prov.opening_stock(assortment, inputs.products, inputs.table("category_bands"),
                              scale_factor, seed)


def reorder_policy(spark: SparkSession, root: str, ratio: float = 0.5,
                   lead_time: int = 1) -> DataFrame:
    stock = Inputs(spark, root).stock
    return prov.reorder_policy(stock, "reorder_quantity", ratio, lead_time).select(*STOCK_VIEW)


def provision_store_stock(spark: SparkSession, root: str, n: int = 10, seed: int = 0) -> DataFrame:
    """Opening inventory for registered stores without stock, appended to store stock.

    Stores come from the store directory (the loaded stores plus the newly
    registered ones).  The nested form, one row per store, is written too.
    """
    inputs = Inputs(spark, root)
    ws = Workspace(spark, new_run_folder(spark, "provision-stores"))
    stock = inputs.stock.select(*schemas.STOCK.fieldNames())
    ws.append("stock_levels", stock)
    new_rows = prov.provision_store_stock(store_directory(inputs), stock, inputs.products,
                                          inputs.table("category_bands"), n, seed)
    ws.append("new_stock", new_rows)
    added = ws.read_log("new_stock", new_rows.schema)
    ws.append("stock_levels", added)
    ws.write("inventories", prov.nest_inventories(added))
    return added


def provision_warehouse_stock(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """The warehouse inventory, loaded only into an empty warehouse table."""
    inputs = Inputs(spark, root)
    ws = Workspace(spark, new_run_folder(spark, "provision-warehouse"))
    built = prov.provision_warehouse_stock(inputs.products, inputs.table("category_bands"), 100, seed)
    return seed_table(ws, "warehouse_stock", built)


def inventories_for(spark: SparkSession, root: str, retail_ids: list[str] | None = None) -> DataFrame:
    return tables.inventories_for(Inputs(spark, root).stock, retail_ids).select(*STOCK_VIEW)


def find_stock_item(spark: SparkSession, root: str, retail_id: str | None = None,
                    upc: str | None = None) -> DataFrame:
    """One store item; without arguments, the item with the smallest key."""
    stock = Inputs(spark, root).stock
    if retail_id is None or upc is None:
        keys = first_key(stock, ["retail_id", "upc"])
    else:
        keys = spark.createDataFrame([(retail_id, upc)], "retail_id string, upc string")
    return tables.find_stock_item(stock, keys).select(
        "retail_id", "upc", "description", "stock_level", "reorder_quantity", "rop",
        "in_restock", "lead_time")


def nest_inventories(spark: SparkSession, root: str) -> DataFrame:
    """Store stock nested per store: one row per store with its items by upc."""
    return prov.nest_inventories(Inputs(spark, root).stock)


def flatten_inventories(spark: SparkSession, root: str) -> DataFrame:
    """Nest store stock per store, then flatten it back: the table comes back unchanged."""
    nested = prov.nest_inventories(Inputs(spark, root).stock)
    return prov.flatten_inventories(nested)


def set_stock_level(spark: SparkSession, root: str, retail_id: str | None = None,
                    upc: str | None = None, quantity: int = 100) -> DataFrame:
    stock = Inputs(spark, root).stock
    return tables.set_stock_level(stock, retail_id, upc, quantity).select(*STOCK_VIEW)


def update_rows(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return tables.update_rows(inputs.stock, inputs.products).select(
        "retail_id", "upc", "description", "category", "price", "qty", "price_per_kg",
        "stock_level", "rop")


def delete_rows(spark: SparkSession, root: str) -> DataFrame:
    stock = Inputs(spark, root).stock
    return tables.delete_rows(stock).select("retail_id", "upc", "stock_level", "in_restock")


def scan_table(spark: SparkSession, location: str, retail_id: str) -> DataFrame:
    """Stock rows of one store, projected; a location without a table reads empty."""
    stock = read_or_empty(spark, location, schemas.STOCK)
    return stock.where(F.col("retail_id") == F.lit(retail_id)).select(
        "retail_id", "upc", "stock_level")


def scan_store_stock(spark: SparkSession, root: str) -> DataFrame:
    """``scan_table`` over the stock table for the store with the smallest id."""
    inputs = Inputs(spark, root)
    location = table_path(spark, root, "stock_levels")
    first = inputs.stock.agg(F.min("retail_id")).first()[0]
    return scan_table(spark, location, first)


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Append the shoppers twice to an empty customer table; nothing is deduplicated."""
    shoppers = Inputs(spark, root).table("shoppers")
    ws = Workspace(spark, new_run_folder(spark, "customers-append"))
    ws.append("customers", shoppers)
    ws.append("customers", shoppers)
    return ws.read_log("customers", schemas.SHOPPER)


def seed_customers(spark: SparkSession, root: str) -> DataFrame:
    """Load the shoppers into an empty customer table with a typed loyalty flag."""
    ws = Workspace(spark, new_run_folder(spark, "customers"))
    typed = tables.typed_customers(Inputs(spark, root).table("shoppers"))
    return seed_table(ws, "customers", typed)


def list_customers(spark: SparkSession, root: str, n: int = 0) -> DataFrame:
    typed = tables.typed_customers(Inputs(spark, root).table("shoppers"))
    return tables.list_customers(typed, n)


def update_items(spark: SparkSession, root: str, upc: str | None = None,
                 quantity: int = 100) -> DataFrame:
    """Set the stock of embedded items in the nested inventories (all, or one upc).

    Stock is nested per store, the matching items are changed inside the
    arrays with ``transform``, and the inventories are returned flat.
    """
    nested = prov.nest_inventories(Inputs(spark, root).stock)
    match = (lambda item: F.lit(True)) if upc is None else (lambda item: item["upc"] == F.lit(upc))
    updated = prov.update_nested_items(nested, match, stock_level=F.lit(quantity).cast("bigint"))
    return prov.flatten_inventories(updated).select(*STOCK_VIEW)
