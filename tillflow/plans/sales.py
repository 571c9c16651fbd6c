"""Jobs over the till message log: decoding, baskets, velocity and KPIs.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; jobs that keep results write them under a fresh folder
of the shared checkpoint location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.operators import baskets, kpis, warehouse
from tillflow.plans.inputs import WAREHOUSE_COLUMNS, Inputs
from tillflow.session import new_run_folder
from tillflow.sources import messages as msg
from tillflow.sources.tables import Workspace


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted basket messages of every store topic, one row per position."""
    return msg.read_messages(Inputs(spark, root).messages)


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Basket messages set aside with a reason, written to their own table."""
    ws = Workspace(spark, new_run_folder(spark, "quarantine"))
    bad = msg.quarantine_bad_messages(Inputs(spark, root).messages)
    ws.append("quarantine", bad)
    return ws.read_log("quarantine", bad.schema)


def route_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each log position classified by topic, with its store and reply topics."""
    return msg.route_messages(Inputs(spark, root).messages)


def read_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per basket id; redelivered copies removed."""
    return Inputs(spark, root).transactions


def dedupe_redelivered_baskets(spark: SparkSession, root: str) -> DataFrame:
    """Basket ids delivered more than once, with copy counts and arrivals."""
    return msg.dedupe_redelivered_baskets(Inputs(spark, root).messages)


def explode_baskets(spark: SparkSession, root: str) -> DataFrame:
    return baskets.explode_baskets(Inputs(spark, root).transactions)


def basket_totals(spark: SparkSession, root: str) -> DataFrame:
    return baskets.basket_totals(Inputs(spark, root).transactions)


def basket_total_check(spark: SparkSession, root: str) -> DataFrame:
    return baskets.basket_total_check(Inputs(spark, root).transactions)


def assemble_baskets(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return baskets.assemble_baskets(inputs.transactions, inputs.products)


def sales_velocity(spark: SparkSession, root: str) -> DataFrame:
    return kpis.sales_velocity(Inputs(spark, root).transactions)


def daily_store_velocity(spark: SparkSession, root: str) -> DataFrame:
    return kpis.daily_store_velocity(Inputs(spark, root).transactions)


def top_customer(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    return kpis.top_customer(Inputs(spark, root).transactions, k)


def best_selling_product(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    return kpis.best_selling_product(Inputs(spark, root).transactions, k)


def top_revenue_product(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    return kpis.top_revenue_product(Inputs(spark, root).transactions, k)


def store_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpis.store_kpis(Inputs(spark, root).transactions)


def update_reorder_points(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse reorder points from the velocity over all baskets."""
    inputs = Inputs(spark, root)
    velocity = kpis.sales_velocity(inputs.transactions)
    updated = warehouse.update_reorder_points(inputs.warehouse, velocity)
    return updated.select("upc", "lead_time", "rop")


def units_and_reorder_points(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product and its new warehouse reorder point.

    The updated warehouse is written as a new snapshot; the result lists each
    sold upc with its velocity and new reorder point (null when the warehouse
    does not stock it).
    """
    inputs = Inputs(spark, root)
    ws = Workspace(spark, new_run_folder(spark, "reorder-points"))
    # One row per product: computed once, used for the update and the result.
    velocity = ws.write("velocity", kpis.sales_velocity(inputs.transactions))
    updated = ws.write("warehouse_stock", warehouse.update_reorder_points(
        inputs.warehouse.select(*WAREHOUSE_COLUMNS), velocity))
    return velocity.join(updated.select("upc", "rop"), "upc", "left").select(
        "upc", "velocity", "rop")


def save_stats(spark: SparkSession, root: str, trial_number: str = "1",
               run_at: dt.datetime | None = None, workspace: Workspace | None = None) -> DataFrame:
    """Append one statistics record of the three indicators over all baskets.

    Velocities go to a side table keyed by the trial, so the record itself
    does not grow with the catalog.
    """
    inputs = Inputs(spark, root)
    ws = workspace or Workspace(spark, new_run_folder(spark, "stats"))
    stamp = F.current_timestamp() if run_at is None else F.lit(run_at).cast("timestamp")
    txns = inputs.transactions
    record = kpis.kpi_record(txns).select(
        stamp.alias("run_at"),
        F.lit(trial_number).alias("trial_number"), *kpis.KPI_COLUMNS)
    ws.append("statistics", record)
    ws.append("velocity", kpis.sales_velocity(txns).withColumn("trial_number", F.lit(trial_number)),
              partition_by=["trial_number"])
    stats = ws.read_log("statistics", schemas.STATS)
    return stats.where(F.col("trial_number") == trial_number)


def basket_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Export the transaction table as a JSON Lines basket file and read it back.

    The file is written under a fresh folder of the shared checkpoint
    location and read with the declared basket schema.
    """
    path = new_run_folder(spark, "basket-file") + "/baskets"
    msg.write_basket_file(Inputs(spark, root).transactions, path)
    return msg.read_basket_file(spark, path)
