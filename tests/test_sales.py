"""Message decoding, baskets, velocity and the sales indicators."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import at, basket, messages_df
from tillflow.operators import kpis
from tillflow.schemas import WAREHOUSE_STOCK
from tillflow.sources import messages as msg

# Made-up baskets: (txn_id, client, lines (upc, quantity, price), total).
BASKETS = [
    ("t1", "c1", [("A", 2, 1.50), ("B", 1, 4.00)], 7.00),
    ("t2", "c1", [("A", 2, 1.50), ("C", 1, 3.00)], 6.00),
    ("t3", "c2", [("B", 2, 4.00)], 8.00),
    ("t4", "c3", [("A", 1, 1.20)], 1.20),
    ("t5", "c3", [], 0.00),
]


@pytest.fixture()
def log(spark):
    rows = [("alba.s1", 0, i, basket(t, lines, c, total), at(i))
            for i, (t, c, lines, total) in enumerate(BASKETS)]
    return messages_df(spark, rows)


def test_velocity_and_indicators(spark, log):
    txns = msg.read_transactions(log)
    velocity = {r.upc: r.velocity for r in kpis.sales_velocity(txns).collect()}
    assert velocity == {"A": 5, "B": 3, "C": 1}
    top = kpis.top_customer(txns).collect()
    assert [(r.rank, r.client_id, r.max_total) for r in top] == [(1, "c2", Decimal("8.00"))]
    best = kpis.best_selling_product(txns).collect()
    assert [(r.upc, r.price, r.units) for r in best] == [("A", Decimal("1.50"), 4)]
    revenue = kpis.top_revenue_product(txns).collect()
    assert [(r.upc, r.revenue) for r in revenue] == [("B", Decimal("12.00"))]
    record = kpis.kpi_record(txns).collect()[0]
    assert (record.top_client_id, record.best_seller_upc, record.top_revenue_upc) == ("c2", "A", "B")
    assert kpis.top_customer(txns, k=10).count() == 3


def test_kpis_of_no_sales_are_null(spark, log):
    none = msg.read_transactions(log).limit(0)
    record = kpis.kpi_record(none).collect()
    assert len(record) == 1 and all(v is None for v in record[0])
    assert kpis.sales_velocity(none).count() == 0


def test_bad_messages_are_set_aside(spark, log):
    # Made-up broken values next to good ones.
    bad = messages_df(spark, [
        ("alba.s1", 1, 0, b"{bad", at(10)), ("alba.s1", 1, 1, b"{}", at(11)),
        ("alba.s1", 1, 2, b"null", at(12)), ("alba.s1", 1, 3, b"", at(13)),
        ("alba.s1", 1, 4, b'{"txn_id": "x", "shopping_list": "A"}', at(14)),
        ("alba.s1", 1, 5, b'{"txn_id": "", "shopping_list": []}', at(15)),
        ("alba.s1", 1, 6, None, at(16)), ("alba.s1", 1, 7, b"\xff\xfe{", at(17)),
    ])
    both = log.unionByName(bad).unionByName(bad)
    reasons = {r.offset: r.reason for r in msg.quarantine_bad_messages(both).collect()}
    assert reasons == {0: "corrupt", 1: "incomplete", 2: "corrupt", 3: "corrupt",
                       4: "incomplete", 5: "incomplete", 6: "corrupt", 7: "corrupt"}
    good = msg.read_messages(both)
    assert good.count() == len(BASKETS)
    raw = msg.quarantine_bad_messages(both).where("offset = 7").collect()[0].raw
    assert raw == "��{"


def test_escaped_and_raw_text_decode_equal(spark):
    escaped = b'{"txn_id": "e1", "shopping_list": [{"upc": "A", "description": "Cr\\u00e8me"}]}'
    raw = '{"txn_id": "e2", "shopping_list": [{"upc": "A", "description": "Crème"}]}'.encode()
    txns = msg.read_transactions(messages_df(spark, [
        ("alba.s1", 0, 0, escaped, at(0)), ("alba.s1", 0, 1, raw, at(1))]))
    names = {r.txn_id: r.shopping_list[0].description for r in txns.collect()}
    assert names["e1"] == names["e2"] == "Crème"


def test_redelivery_keeps_first_copy(spark, log):
    again = messages_df(spark, [("alba.s1", 1, 9, basket("t1", [("A", 9, 1.0)], "c9"), at(30))])
    txns = msg.read_transactions(log.unionByName(again))
    t1 = txns.where("txn_id = 't1'").collect()[0]
    assert t1.client_id == "c1" and t1.arrival == at(0)
    copies = msg.dedupe_redelivered_baskets(log.unionByName(again).unionByName(again)).collect()
    assert [(r.txn_id, r.copies) for r in copies] == [("t1", 2)]


def test_routes_and_valid_topics_count_once(spark, log):
    valid = log.withColumn("topic", F.lit("alba.s1.validtxns"))
    routed = {r.kind for r in msg.route_messages(log.unionByName(valid)).collect()}
    assert routed == {"basket", "valid"}
    sales = msg.decode_transactions_from_valid_topics(log.unionByName(valid))
    velocity = {r.upc: r.velocity for r in kpis.sales_velocity(
        sales.withColumnRenamed("timestamp", "arrival")).collect()}
    assert velocity == {"A": 5, "B": 3, "C": 1}
    kinds = msg.route_messages(messages_df(spark, [
        ("s1.receiveorder", 0, 0, b"{}", at(0)), ("s1.requestorder", 0, 0, b"{}", at(0)),
        ("a.b.c.d", 0, 0, b"{}", at(0))])).collect()
    assert {(r.kind, r.retail_id, r.receive_topic) for r in kinds} == {
        ("receipt", "s1", "s1.receiveorder"), ("request", "s1", "s1.receiveorder"),
        ("other", None, None)}


def test_accepted_and_quarantined_cover_every_position_once(spark):
    import random
    rng = random.Random(5)
    # Made-up values: good baskets, truncations, random bytes and odd JSON.
    pool = [basket(f"p{i}", [("A", 1, 1.0)]) for i in range(20)]
    pool += [v[: rng.randint(0, len(v))] for v in pool[:10]]
    pool += [bytes(rng.randrange(256) for _ in range(rng.randint(0, 30))) for _ in range(20)]
    pool += [b"[]", b"7", b'"text"', b'{"txn_id": null, "shopping_list": []}', None]
    rows = [("alba.s1", i % 2, i, v, at(i)) for i, v in enumerate(pool)]
    rows += [("s1.receiveorder", 0, 0, b"{}", at(0)), ("alba.s1.validtxns", 0, 0, pool[0], at(0))]
    log = messages_df(spark, rows + rows[:7])
    good = {(r.topic, r.partition, r.offset) for r in msg.read_messages(log).collect()}
    bad = {(r.topic, r.partition, r.offset) for r in msg.quarantine_bad_messages(log).collect()}
    basket_positions = {(t, p, o) for t, p, o, _, _ in rows if t == "alba.s1"}
    assert not good & bad
    assert good | bad == basket_positions
    assert msg.read_messages(log).count() == len(good)
