"""Store-side jobs: deciding baskets, deliveries, reorders and closing stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import fold, warehouse
from tillflow.plans.inputs import Inputs
from tillflow.session import new_run_folder
from tillflow.sources import messages as msg
from tillflow.sources.tables import Workspace

STOCK_OUT = ["retail_id", "upc", "stock_level", "reorder_quantity", "rop", "in_restock",
             "lead_time"]


def run_fold(inputs: Inputs, atomic: bool = True) -> DataFrame:
    """The fold log of all baskets and deliveries.

    The log is stored: decisions, orders and closing stock are
    all read from the same written tables, so the fold runs once and a lost
    executor never reruns it from the raw log.
    """
    return fold.fold_stores(msg.read_copies(inputs.messages), inputs.deliveries, inputs.stock, atomic=atomic,
                            later=msg.later_copies(inputs.messages))


def apply_sales(spark: SparkSession, root: str, atomic: bool = True) -> DataFrame:
    """Accept or reject each basket against its store's running stock."""
    return fold.decisions(run_fold(Inputs(spark, root), atomic))


def reorder_requests(spark: SparkSession, root: str, atomic: bool = True) -> DataFrame:
    """Orders raised when a sale first takes an item below its reorder point."""
    return fold.orders(run_fold(Inputs(spark, root), atomic))


def accepted_transactions(inputs: Inputs, log: DataFrame, columns: list[str] | None = None,
                          fields: list[str] | None = None) -> DataFrame:
    """Accepted baskets, or the chosen columns and line fields of them.

    The messages are decoded again, because that moves the baskets only once: they meet
    their decisions and lose their redelivered copies in the same shuffle.
    """
    return msg.read_transactions(inputs.messages, columns, fields, fold.decisions(log).where("accepted").select("txn_id"))


def valid_sales(spark: SparkSession, root: str) -> DataFrame:
    """Accepted baskets, unchanged; published to their valid-sales topics.

    Rejected baskets go to their own table with the reason.
    """
    inputs = Inputs(spark, root)
    ws = Workspace(spark, new_run_folder(spark, "valid-sales"))
    log = run_fold(inputs)
    # Written once, so that all baskets meet their decisions in one shuffle.
    decided = ws.write("decided", inputs.transactions.join(fold.reasons(log), "txn_id"))
    valid, rejected = decided.where("accepted").drop("accepted", "reason"), decided.where("not accepted").drop("accepted")
    publish_valid_sales(ws, valid)
    ws.append("rejected_sales", rejected)
    return valid


def valid_sales_messages(valid: DataFrame) -> DataFrame:
    """Accepted baskets as messages on ``<city>.<retail_id>.validtxns``.

    The value is the decoded basket written as JSON again; the message time is its arrival.
    """
    topic = F.concat_ws(".", "city", "retail_id", F.lit("validtxns"))
    value = F.to_json(F.struct("txn_id", "date", "client_id", "shopping_list", "total_cost"),
                      {"timestampFormat": msg.JSON_OPTIONS["timestampFormat"]})
    return valid.select(topic.alias("topic"), F.encode(F.col("retail_id"), "UTF-8").alias("key"),
                        F.encode(value, "UTF-8").alias("value"),
                        F.col("arrival").alias("timestamp"))


def publish_valid_sales(ws: Workspace, valid: DataFrame) -> None:
    ws.append("messages", valid_sales_messages(valid), partition_by=["topic"])


def rejected_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected basket with the reason it was rejected."""
    return fold.rejection_reasons(run_fold(Inputs(spark, root)))


def apply_restocks(spark: SparkSession, root: str) -> DataFrame:
    """Store stock after every delivery and no sales.

    Deliveries only add stock, so their order does not matter: successful
    ones are summed per store item and joined onto the stock table.
    """
    inputs = Inputs(spark, root)
    stock = inputs.stock
    keys = stock.select("retail_id", "upc").withColumn("_stocked", F.lit(True))
    good = (inputs.deliveries.join(keys, ["retail_id", "upc"], "inner")
            .where(F.col("quantity") > 0)
            .groupBy("retail_id", "upc")
            .agg(F.sum("quantity").cast("bigint").alias("received")))
    joined = stock.join(good, ["retail_id", "upc"], "left")
    got = F.col("received").isNotNull()
    return joined.select(
        "retail_id", "upc",
        (F.col("stock_level") + F.coalesce(F.col("received"), F.lit(0))).cast("bigint").alias("stock_level"),
        F.when(got, F.lit(False)).otherwise(F.col("in_restock")).alias("in_restock"),
        F.coalesce(F.col("received"), F.lit(0)).cast("bigint").alias("received"))


def closing_stock_table(stock: DataFrame, log: DataFrame) -> DataFrame:
    """The stock table with each item's closing level and flag from the fold."""
    closing = fold.closing_stock(log).select(
        "retail_id", "upc", F.col("stock_level").alias("_level"),
        F.col("in_restock").alias("_flag"))
    joined = stock.join(closing, ["retail_id", "upc"], "left")
    return joined.select(
        *[F.coalesce(F.col("_level"), F.col("stock_level")).alias("stock_level") if c == "stock_level"
          else F.coalesce(F.col("_flag"), F.col("in_restock")).alias("in_restock") if c == "in_restock"
          else F.col(c) for c in stock.columns])


def process_store_baskets(spark: SparkSession, root: str, atomic: bool = True) -> DataFrame:
    """The stores' whole till day in batch, ending with the closing stock.

    Writes the quarantine, one decision per basket, the valid sales (also
    published to their topics), the reorder requests (also published to
    ``<retail_id>.requestorder``) and the closing stock snapshot.
    """
    inputs = Inputs(spark, root)
    ws = Workspace(spark, new_run_folder(spark, "store-day"))
    ws.append("quarantine", msg.quarantine_bad_messages(inputs.messages))
    log = run_fold(inputs, atomic)
    ws.append("decisions", fold.decisions(log))
    valid = accepted_transactions(inputs, log)
    publish_valid_sales(ws, valid)
    requests = fold.orders(log)
    ws.append("reorder_requests", requests)
    ws.append("messages", msg.encode_messages(
        requests, warehouse.request_topic(F.col("retail_id")), F.col("retail_id"),
        ["order_id", "retail_id", "upc", "quantity"]), partition_by=["topic"])
    closing = ws.write("stock_levels", closing_stock_table(inputs.stock, log))
    return closing.select(*STOCK_OUT)


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Opening, sold, received, closing and orders per store item."""
    inputs = Inputs(spark, root)
    closing = fold.closing_stock(run_fold(inputs))
    return inputs.stock.select("retail_id", "upc", F.col("stock_level").alias("opening")).join(
        closing, ["retail_id", "upc"], "left").select(
        "retail_id", "upc", "opening",
        F.coalesce("sold", F.lit(0)).cast("bigint").alias("sold"),
        F.coalesce("received", F.lit(0)).cast("bigint").alias("received"),
        F.coalesce("stock_level", "opening").cast("bigint").alias("closing"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))


def below_reorder_point(spark: SparkSession, root: str) -> DataFrame:
    """Store items below their reorder point with no order open.

    Copies of a store item agree on stock and policy, so the filter runs
    before the copies collapse and reaches the table scan.
    """
    stock = Inputs(spark, root).table("stock_levels")
    return warehouse.below_reorder_point(stock).dropDuplicates(["retail_id", "upc"])
