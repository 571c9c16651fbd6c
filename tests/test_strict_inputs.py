"""Odd inputs that must neither pass as good ones nor stop a job; all of them are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import at, delivery, messages_df
from tillflow import schemas
from tillflow.functions.columns import money_round, price_per_kg
from tillflow.operators import kpis, provisioning
from tillflow.sources import messages as msg


def text(**fields) -> str:
    return json.dumps({"txn_id": "t", "shopping_list": []} | fields)


@pytest.mark.parametrize("value, reason", [
    (text(), None),
    (text(txn_id=5), "incomplete"), (text(txn_id=True), "incomplete"), (text(txn_id={"a": 1}), "incomplete"),
    (text(txn_id=""), "incomplete"), (text(shopping_list=None), "incomplete"), (text(shopping_list={}), "incomplete"),
    (text(shopping_list=[7]), None), (text(client_id=9), None),
    (text() + " tail", "corrupt"), (text() + text(), "corrupt"), (text() + "," + text(), "corrupt"),
    (text()[:-1], "corrupt"), ("null", "corrupt"), ("[]", "corrupt"), ("7", "corrupt"), ("", "corrupt"), ("], [", "corrupt"),
])
def test_baskets_are_decoded_strictly(spark, value, reason):
    log = messages_df(spark, [("city.r1", 0, 1, value.encode(), at(0))] * 2)
    assert msg.read_messages(log).count() == int(reason is None)
    assert [r.reason for r in msg.quarantine_bad_messages(log).collect()] == ([] if reason is None else [reason])


def test_numbers_and_dates_of_baskets(spark):
    lines = [{"upc": "u", "quantity": 2.0, "price": 1.5}, 7, {"upc": "v", "quantity": "x"}]
    log = messages_df(spark, [("city.r1", 0, i, text(date=d, shopping_list=lines).encode(), at(0))
                              for i, d in enumerate(["12:30", "2026-12-01T08:00:00", "soon", "2026-13-01"])])
    rows = sorted(msg.read_messages(log).collect(), key=lambda r: r.offset)
    assert [r.date for r in rows] == [None, dt.datetime(2026, 12, 1, 8), None, None]
    assert [(line.upc, line.quantity) for line in rows[0].shopping_list] == [("u", 2), (None, None), ("v", None)]


def test_deliveries_need_text_ids_and_whole_quantities(spark):
    bad = [delivery(5, "r1", "u", 1), delivery("o", "r1", 7, 1), delivery("o", "r1", "u", "1"), delivery("o", "r1", "u", 1.5),
           delivery("o", "r1", "u", 1) + b"x"]
    log = messages_df(spark, [("r1.receiveorder", 0, i, v, at(i)) for i, v in enumerate([*bad, delivery("good", "r1", "u", 3)])])
    assert [(r.order_id, r.quantity) for r in msg.read_deliveries(log).collect()] == [("good", 3)]


def test_missing_band_fails_whatever_is_read(spark):
    products = spark.createDataFrame([("p", "known"), ("q", "unknown")], "product_id string, category string")
    bands = spark.createDataFrame([("known", 1, 2)], "category string, min_qty int, max_qty int")
    joined = provisioning.attach_category_bands(products, bands)
    for read in (joined.count, joined.select("product_id").collect):
        with pytest.raises(Exception, match="no quantity band"):
            read()
    assert provisioning.attach_category_bands(products.where("product_id = 'p'"), bands).count() == 1


def test_unknown_quantities_add_nothing(spark):
    sales = spark.createDataFrame([("t", [("u", None, None, None)]), ("s", [("v", None, None, 2), ("v", None, None, None)])],
                                  schemas.T.StructType([schemas.T.StructField("txn_id", schemas.T.StringType()),
                                                        schemas.T.StructField("shopping_list", schemas.SHOPPING_LIST)]))
    assert {r.upc: r.velocity for r in kpis.sales_velocity(sales).collect()} == {"u": 0, "v": 2}


def test_huge_numbers_give_null(spark):
    row = spark.range(1).select(price_per_kg(F.lit("Euro 999999999999999,00 / g")).alias("a"),
                                money_round(F.lit("99999999999999999.99").cast("decimal(30,2)")).alias("b")).first()
    assert (row.a, row.b) == (None, None)
