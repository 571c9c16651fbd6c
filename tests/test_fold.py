"""The store fold: fixture cases in both modes, and a brute-force replay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import at, basket, data_dir, delivery, messages_df, stock_df
from tillflow.operators import fold
from tillflow.operators.stock_bounds import BASKET, DELIVERY, pack, period, unpack
from tillflow.plans.inputs import Inputs
from tillflow.sources import messages as msg

STORE = "s1"
TOPIC = "alba.s1"


def _events(spark):
    # Made-up baskets and one delivery for store s1.
    rows = [
        (TOPIC, 0, 0, basket("t1", [("A", 5, 1.0)]), at(1)),
        (TOPIC, 0, 1, basket("t2", [("A", 1, 1.0), ("B", 5, 1.0)]), at(2)),
        (TOPIC, 0, 2, basket("t3", [("A", 1, 1.0), ("B", 3, 1.0)]), at(3)),
        (TOPIC, 0, 3, basket("t4", [("A", 4, 1.0)]), at(4)),
        ("s1.receiveorder", 0, 0, delivery("o5", STORE, "A", 10), at(5)),
        (TOPIC, 0, 4, basket("t6", [("Z", 1, 1.0)]), at(6)),
        (TOPIC, 0, 5, basket("t7", [("A", 6, 1.0)]), at(7)),
        (TOPIC, 0, 6, basket("t8", []), at(8)),
        (TOPIC, 0, 7, basket("t9", [("B", 1, 1.0), ("B", 1, 1.0)]), at(9)),
    ]
    messages = messages_df(spark, rows)
    stock = stock_df(spark, [(STORE, "A", 10, 10, 5, False, 1), (STORE, "B", 4, 4, 2, False, 1)])
    return msg.read_transactions(messages), msg.read_deliveries(messages), stock


@pytest.mark.parametrize("atomic, accepted, final, ordered", [
    (True, {"t1", "t3", "t4", "t7", "t8"}, {"A": 4, "B": 1}, [("A", "t3"), ("A", "t7"), ("B", "t3")]),
    (False, {"t1", "t3", "t7", "t8"}, {"A": 7, "B": 0}, [("A", "t2"), ("B", "t3")]),
])
def test_fixture_fold(spark, atomic, accepted, final, ordered):
    txns, deliveries, stock = _events(spark)
    log = fold.fold_stores(txns, deliveries, stock, atomic=atomic).cache()
    got = {r.txn_id: r.accepted for r in fold.decisions(log).collect()}
    assert {t for t, ok in got.items() if ok} == accepted
    assert set(got) == {"t1", "t2", "t3", "t4", "t6", "t7", "t8", "t9"}
    closing = {r.upc: r.stock_level for r in fold.closing_stock(log).collect()}
    assert closing == final
    assert sorted((r.upc, r.txn_id) for r in fold.orders(log).collect()) == ordered
    applied = [r.applied for r in fold.delivery_outcomes(log).collect()]
    assert applied == [True]


def test_unknown_store_and_bad_quantities_reject(spark):
    # Made-up baskets: an unknown store, quantity 0, a negative and a null quantity.
    rows = [
        ("alba.nowhere", 0, 0, basket("u1", [("A", 1, 1.0)]), at(1)),
        ("alba.nowhere", 0, 1, basket("u2", []), at(2)),
        (TOPIC, 0, 0, basket("u3", [("A", 0, 1.0)]), at(3)),
        (TOPIC, 0, 1, basket("u4", [("A", -1, 1.0)]), at(4)),
        (TOPIC, 0, 2, b'{"txn_id": "u5", "shopping_list": [{"upc": "A"}]}', at(5)),
        ("nowhere.receiveorder", 0, 0, delivery("o1", "nowhere", "A", 5), at(6)),
        ("s1.receiveorder", 0, 0, delivery("o2", STORE, "A", 0), at(7)),
    ]
    messages = messages_df(spark, rows)
    stock = stock_df(spark, [(STORE, "A", 10, 10, 5, False, 1)])
    log = fold.fold_stores(msg.read_transactions(messages), msg.read_deliveries(messages), stock)
    assert not any(r.accepted for r in fold.decisions(log).collect())
    assert {r.order_id: r.applied for r in fold.delivery_outcomes(log).collect()} == {
        "o1": False, "o2": False}
    assert [r.stock_level for r in fold.closing_stock(log).collect()] == [10]


def replay(txns, deliveries, stock, atomic=True):
    """Brute-force replay: one store at a time, events in (arrival, kind, id) order."""
    state = {}
    for r in stock:
        state.setdefault(r["retail_id"], {})[r["upc"]] = {
            "level": r["stock_level"], "rop": r["rop"], "q": r["reorder_quantity"],
            "flag": r["in_restock"]}
    events = [(t["arrival"], 1, t["txn_id"], "basket", t) for t in txns]
    events += [(d["arrival"], 0, d["order_id"], "delivery", d) for d in deliveries]
    decisions, orders = {}, []
    for _, _, _, kind, e in sorted(events, key=lambda x: (x[0], x[1], x[2])):
        items = state.get(e["retail_id"])
        if kind == "delivery":
            item = (items or {}).get(e["upc"])
            if item is not None and e["quantity"] is not None and e["quantity"] > 0:
                item["level"] += e["quantity"]
                item["flag"] = False
            continue
        if not items:
            decisions[e["txn_id"]] = False
            continue
        trial = {u: dict(v) for u, v in items.items()}
        raised, ok = [], True
        for line in e["shopping_list"]:
            item = trial.get(line["upc"])
            q = line["quantity"]
            if item is None or q is None or q < 1 or item["level"] < q:
                ok = False
                break
            item["level"] -= q
            if item["level"] < item["rop"] and not item["flag"]:
                item["flag"] = True
                raised.append((e["retail_id"], line["upc"], e["txn_id"]))
        if ok or not atomic:
            state[e["retail_id"]] = trial
            orders += raised
        decisions[e["txn_id"]] = ok
    closing = {(r, u): v["level"] for r, items in state.items() for u, v in items.items()}
    return decisions, sorted(orders), closing


@pytest.mark.parametrize("atomic", [True, False])
def test_fold_matches_replay_on_tables(spark, atomic):
    inputs = Inputs(spark, data_dir("sf0.01"))
    txns, deliveries, stock = inputs.transactions, inputs.deliveries, inputs.stock
    log = fold.fold_stores(txns, deliveries, stock, atomic=atomic).cache()
    want_dec, want_orders, want_closing = replay(
        [r.asDict(recursive=True) for r in txns.collect()],
        [r.asDict() for r in deliveries.collect()],
        [r.asDict() for r in stock.collect()], atomic)
    got_dec = {r.txn_id: r.accepted for r in fold.decisions(log).collect()}
    assert got_dec == want_dec
    got_orders = sorted((r.retail_id, r.upc, r.txn_id) for r in fold.orders(log).collect())
    assert got_orders == want_orders
    got_closing = {(r.retail_id, r.upc): r.stock_level for r in fold.closing_stock(log).collect()}
    assert got_closing == want_closing


def test_fold_laws_and_partitioning(spark):
    inputs = Inputs(spark, data_dir("sf0.01"))
    stock = inputs.stock
    log = fold.fold_stores(inputs.transactions, inputs.deliveries, stock).cache()
    closing = fold.closing_stock(log).join(
        stock.select("retail_id", "upc", F.col("stock_level").alias("opening")), ["retail_id", "upc"])
    broken = closing.where(
        (F.col("stock_level") != F.col("opening") - F.col("sold") + F.col("received"))
        | (F.col("stock_level") < 0))
    assert broken.count() == 0
    # Decisions do not depend on how the inputs are partitioned.
    other = fold.fold_stores(inputs.transactions.repartition(3), inputs.deliveries.repartition(5),
                             stock.repartition(2), partitions=3)
    assert sorted(fold.decisions(other).collect()) == sorted(fold.decisions(log).collect())


def _random_stores(spark, stores=300, seed=11):
    """Made-up stores with adversarial event mixes, one scenario per store."""
    import datetime as dt
    import random

    rng = random.Random(seed)
    stock_rows, txns, deliveries = [], [], []
    t0 = dt.datetime(2026, 12, 1)
    for s in range(stores):
        rid = f"r{s:03d}"
        upcs = [f"u{i}" for i in range(rng.randint(1, 4))]
        for u in upcs:
            level = rng.choice([0, 1, 2, 5, 10, 30])
            q = rng.choice([2, 5, 10])
            stock_rows.append((rid, u, level, q, q / 2, rng.random() < 0.2, 1))
        for e in range(rng.randint(0, 25)):
            at = t0 + dt.timedelta(days=rng.randint(0, 3), minutes=rng.randint(0, 8))
            if rng.random() < 0.2:
                deliveries.append({"order_id": f"o{s}-{e}", "retail_id": rid,
                                   "upc": rng.choice(upcs + ["zz"]),
                                   "quantity": rng.choice([0, 1, 3, 8, -1, None]), "arrival": at})
            else:
                lines = [{"upc": rng.choice(upcs + (["zz"] if rng.random() < 0.05 else [])),
                          "description": None, "price": None,
                          "quantity": rng.choice([1, 1, 2, 3, 5, 0, -1, None]
                                                 if rng.random() < 0.1 else [1, 1, 2, 3])}
                         for _ in range(rng.randint(0, 4))]
                txns.append({"txn_id": f"t{s}-{e}", "retail_id": rid, "city": "c", "arrival": at,
                             "date": None, "client_id": None, "total_cost": None,
                             "shopping_list": lines})
    from tillflow import schemas
    t_df = spark.createDataFrame(txns, schemas.TRANSACTION)
    d_df = spark.createDataFrame(deliveries, "order_id string, retail_id string, upc string, "
                                 "quantity bigint, arrival timestamp")
    return t_df, d_df, stock_df(spark, stock_rows), txns, deliveries, stock_rows


def test_random_stores_match_replay(spark):
    t_df, d_df, s_df, txns, deliveries, stock_rows = _random_stores(spark)
    stock = [{"retail_id": r, "upc": u, "stock_level": lv, "reorder_quantity": q, "rop": rop,
              "in_restock": f} for r, u, lv, q, rop, f, _ in stock_rows]
    want_dec, want_orders, want_closing = replay(txns, deliveries, stock)
    for partitions in (1, 5):
        log = fold.fold_stores(t_df, d_df, s_df, partitions=partitions).cache()
        # At most one open order per store item: between two orders of an item
        # an applied delivery of it must come.
        events = sorted([("o", r.retail_id, r.upc, r.arrival, r.event_id)
                         for r in log.where("tag = 'order'").collect()]
                        + [("d", r.retail_id, r.upc, r.arrival, r.event_id)
                           for r in log.where("tag = 'delivery' AND accepted").collect()],
                        key=lambda e: (e[1], e[2], e[3], 0 if e[0] == "d" else 1, e[4]))
        last = {}
        for kind, rid, upc, _, _ in events:
            if kind == "o":
                assert last.get((rid, upc)) != "o"
            last[(rid, upc)] = kind
        assert {r.txn_id: r.accepted for r in fold.decisions(log).collect()} == want_dec
        assert sorted((r.retail_id, r.upc, r.txn_id) for r in fold.orders(log).collect()) == want_orders
        assert {(r.retail_id, r.upc): r.stock_level
                for r in fold.closing_stock(log).collect()} == want_closing


def test_packed_events_keep_their_values_in_little_space(spark):
    # Made-up events of two days: null and repeated items, bad quantities, and one event without an arrival.
    lines = [[("A", 2), ("B", 1), ("A", 1)], [("A", None)], [(None, 1)], [], None]
    rows = [("s1", at(i), BASKET, f"t{i:03d}", None, None, lines[i % 5]) for i in range(250)]
    rows += [("s1", at(3000), DELIVERY, "d1", "A", 5, None), ("s1", at(3001), DELIVERY, "d2", "A", None, None),
             ("s1", None, DELIVERY, "d3", None, 2, None)]
    events = spark.createDataFrame(rows, "retail_id string, arrival timestamp, kind int, event_id string, upc string, "
                                         "quantity long, lines array<struct<upc: string, quantity: long>>") \
        .withColumn("period", period(F.col("arrival")))
    blocks = pack(events, 3).orderBy("period", "place").collect()
    assert len(blocks) == 1 + 3 + 1
    assert sum(len(b.needs) + len(b.events) for b in blocks) < 20 * len(rows)
    found = [(b.retail_id, arrival, *rest, [(x["upc"], x["quantity"]) for x in found])
             for b in blocks for arrival, *rest, found in unpack(b.events)]
    assert found == [(*r[:-1], r[-1] or []) for r in sorted(rows, key=lambda r: r[1] or at(-1))]


def test_log_tells_why_a_basket_failed_and_which_items_ran_out(spark):
    txns, deliveries, stock = _events(spark)
    log = fold.fold_stores(txns, deliveries, stock)
    assert {r.txn_id: r.reason for r in fold.rejection_reasons(log).collect()} == {
        "t2": "insufficient_stock", "t6": "unknown_item", "t9": "insufficient_stock"}
    found = {r.txn_id: (r.units, r.uncovered, [tuple(x) for x in r.short or []]) for r in fold.sound_decisions(log).collect()}
    assert found == {"t1": (5, None, []), "t2": (6, "B", [("B", True)]), "t3": (4, None, []), "t4": (4, None, [("A", False)]),
                     "t7": (6, None, []), "t8": (0, None, []), "t9": (2, "B", [("B", True)])}


def test_only_chosen_parts_of_baskets_are_read(spark):
    # Made-up baskets, one delivered again later to another store's topic.
    rows = [(TOPIC, 0, 0, basket("t1", [("A", 5, 1.0)]), at(1)), ("bra.s2", 0, 0, basket("t1", [("B", 1, 1.0)]), at(2)),
            (TOPIC, 0, 1, basket("t2", []), at(3))]
    messages = messages_df(spark, rows)
    read = msg.read_transactions(messages, msg.EVENT_COLUMNS, msg.EVENT_FIELDS, spark.createDataFrame([("t1",)], "txn_id string"))
    assert read.schema["shopping_list"].dataType.elementType.names == ["upc", "quantity"]
    assert [tuple(r) for r in read.collect()] == [("t1", "s1", at(1), [("A", 5)])]


def test_only_first_copies_count_and_baskets_move_once(spark):
    # Made-up baskets: t1 comes again at once, later that day, next day and in another store; one row is read twice.
    first = (TOPIC, 1, 7, basket("t1", [("A", 4, 1.0)]), at(1))
    rows = [first, first, (TOPIC, 1, 8, first[3], at(1)), (TOPIC, 0, 9, first[3], at(5)), (TOPIC, 0, 10, first[3], at(2000)),
            ("bra.s2", 0, 0, first[3], at(2)), (TOPIC, 0, 0, basket("t2", [("A", 3, 1.0)]), at(3)),
            (TOPIC, 0, 1, basket("t0", [("A", 1, 1.0)]), at(4))]
    messages = messages_df(spark, rows)
    stock = stock_df(spark, [(STORE, "A", 10, 10, 5, False, 1), ("s2", "A", 10, 10, 5, False, 1)])
    applied = spark.createDataFrame([("t0",)], "txn_id string")
    for atomic in (True, False):
        log = fold.fold_stores(msg.read_copies(messages), msg.read_deliveries(messages), stock, atomic,
                               later=msg.later_copies(messages, applied))
        assert sorted(tuple(r) for r in fold.decisions(log).collect()) == [("t1", STORE, at(1), True), ("t2", STORE, at(3), True)]
        assert {r.retail_id: r.stock_level for r in fold.closing_stock(log).collect()} == {STORE: 3, "s2": 10}
    assert "shopping_list" not in msg.later_copies(messages).columns
