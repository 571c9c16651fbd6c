"""Shared fixtures: one local session, the test data folders, and row builders."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tillflow import schemas

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def data_dir(name: str) -> str:
    """A folder of the test data: ``sf0.001``, ``sf0.01`` or ``odd`` (nulls and repeats)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillflow-tests-", dir="/tmp")
    # Python workers import the package from the repository.
    os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tillflow-case-", dir="/tmp")


T0 = dt.datetime(2026, 12, 1, 8, 0, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def basket(txn_id, lines, client_id="c1", total=None, date="2026-12-01T08:00:00"):
    """A basket message value (invented for the tests)."""
    body = {"txn_id": txn_id, "date": date, "client_id": client_id,
            "shopping_list": [{"upc": u, "description": f"item {u}", "price": p, "quantity": q}
                              for u, q, p in lines]}
    if total is not None:
        body["total_cost"] = total
    return json.dumps(body).encode("utf-8")


def delivery(order_id, retail_id, upc, quantity):
    return json.dumps({"order_id": order_id, "retail_id": retail_id, "upc": upc,
                       "quantity": quantity}).encode("utf-8")


def messages_df(spark, rows):
    """rows: (topic, partition, offset, value bytes, timestamp)."""
    data = [(t, p, o, None, v, ts) for t, p, o, v, ts in rows]
    return spark.createDataFrame(data, schemas.MESSAGE)


def stock_df(spark, rows):
    """rows: (retail_id, upc, stock_level, reorder_quantity, rop, in_restock, lead_time)."""
    data = [(r, u, f"item {u}", "cat", None, None, None, s, q, float(rop), flag, lt)
            for r, u, s, q, rop, flag, lt in rows]
    return spark.createDataFrame(data, schemas.STOCK)
