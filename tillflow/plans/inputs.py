"""Input tables of one data folder, and the derived tables many jobs share."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import ensure_utc
from tillflow.sources import messages as msg
from tillflow.sources.tables import read_input

STOCK_COLUMNS = ["retail_id", "upc", "description", "category", "price", "qty", "price_per_kg",
                 "stock_level", "reorder_quantity", "rop", "in_restock", "lead_time"]
WAREHOUSE_COLUMNS = [c for c in STOCK_COLUMNS if c != "retail_id"]


class Inputs:
    """Lazy access to the tables of ``root`` (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.root, name)

    @property
    def messages(self) -> DataFrame:
        return self.table("market_messages")

    @property
    def stock(self) -> DataFrame:
        """Store stock, one row per store item."""
        return self.table("stock_levels")

    @property
    def warehouse(self) -> DataFrame:
        return self.table("warehouse_stock")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def transactions(self) -> DataFrame:
        return msg.read_transactions(self.messages)

    @cached_property
    def deliveries(self) -> DataFrame:
        return msg.read_deliveries(self.messages)

    def keep_in(self, ws) -> None:
        """Decode the log once: write transactions and deliveries to ``ws`` and
        read them from there for the rest of the job."""
        if getattr(self, "_kept", False):
            return
        self.__dict__["transactions"] = ws.write("transactions", self.transactions)
        self.__dict__["deliveries"] = ws.write("deliveries", self.deliveries)
        self._kept = True


def first_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """The row of ``df`` with the smallest ``cols`` (a one-row key frame)."""
    return df.select(F.min(F.struct(*cols)).alias("k")).select("k.*")
