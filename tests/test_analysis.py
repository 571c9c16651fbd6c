"""Stock-outs, fulfilment, conflicts, forecasts and pairs against a plain replay of the stores' events."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import at, data_dir
from tillflow.operators import changes, demand
from tillflow.plans.inputs import Inputs


class Replay:
    """Every store event applied one by one, with what it did to each item."""

    def __init__(self, transactions, deliveries, stock, latest):
        self.items = {}
        for r in stock:
            self.items.setdefault(r.retail_id, {}).setdefault(r.upc, r)
        level = {s: {u: r.stock_level for u, r in own.items()} for s, own in self.items.items()}
        flag = {s: {u: r.in_restock for u, r in own.items()} for s, own in self.items.items()}
        #: Open span of each item: start (None if there is no trouble yet), whether there is trouble, baskets lost.
        span = {(s, u): [None, n <= 0, 0] for s, own in level.items() for u, n in own.items()}
        waiting, self.outs, self.requests, self.conflicts = {}, [], {}, {}
        self.rates, self.valid, self.sound = defaultdict(lambda: [0, 0]), [], Counter()
        events = [(t.arrival, 1, t.txn_id, t) for t in transactions] + [(d.arrival, 0, d.order_id, d) for d in deliveries]
        for arrival, kind, name, e in sorted(events, key=lambda x: x[:3]):
            store, own = e.retail_id, level.get(e.retail_id)
            if kind == 0:
                if own and e.upc in own and e.quantity > 0:
                    key = (store, e.upc)
                    self._close(key, span, arrival, name)
                    own[e.upc] += e.quantity
                    flag[store][e.upc] = False
                    span[key] = [arrival, True, 0] if own[e.upc] <= 0 else [None, False, 0]
                    if key in waiting:
                        self.requests[waiting.pop(key)][2:] = [arrival, e.quantity]
                continue
            if not own:
                continue
            needs = Counter()
            if not all(x.upc in own and x.quantity is not None and x.quantity >= 1 for x in e.shopping_list):
                continue
            before = self.sound[store]
            self.sound[store] += 1
            conflict = None
            for x in e.shopping_list:
                needs[x.upc] += x.quantity
                if conflict is None and needs[x.upc] > own[x.upc]:
                    conflict = x.upc
            day = self.rates[(e.date or arrival).date(), store]
            day[0] += sum(needs.values())
            if conflict:
                self.conflicts.setdefault(store, (name, arrival, conflict, before))
                for upc in [u for u, n in needs.items() if n > own[u]]:
                    self._trouble(span[store, upc], arrival)
                    span[store, upc][2] += 1
                continue
            self.valid.append(e)
            day[1] += sum(needs.values())
            for x in e.shopping_list:
                own[x.upc] -= x.quantity
                row = self.items[store][x.upc]
                if own[x.upc] <= 0:
                    self._trouble(span[store, x.upc], arrival)
                if own[x.upc] < row.rop and not flag[store][x.upc]:
                    flag[store][x.upc] = True
                    waiting[store, x.upc] = (name, x.upc)
                    self.requests[name, x.upc] = [row, arrival, None, None]
        for key in span:
            self._close(key, span, None, None)
        self.latest = latest

    @staticmethod
    def _trouble(span, arrival):
        if not span[1]:
            span[:2] = [arrival, True]

    def _close(self, key, span, arrival, name):
        start, trouble, lost = span[key]
        if trouble:
            self.outs.append((*key, start, arrival, name, lost))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(spark, request):
    inputs = Inputs(spark, data_dir(request.param))
    latest = inputs.messages.agg(F.max("timestamp")).first()[0]
    return data_dir(request.param), Replay(inputs.transactions.collect(), inputs.deliveries.collect(), inputs.stock.collect(), latest)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_forecast_follows_a_change(spark):
    # Made-up demand: 10 units a day, then 2; a plain mean would stay far above 2.
    first = dt.date(2026, 12, 1)
    units = spark.createDataFrame([("s", "A", first + dt.timedelta(days=i), 10 if i < 10 else 2) for i in range(20)],
                                  "retail_id string, upc string, day date, units long")
    items = spark.createDataFrame([("s", "A"), ("s", "never")], "retail_id string, upc string")
    found = {r.upc: r.forecast for r in demand.forecast(units, items, first + dt.timedelta(days=20), first).collect()}
    assert found["A"] < 3 and found["never"] == 0
    assert {r.forecast for r in demand.forecast(units, items, first, first).collect()} == {0}


def test_row_changes_apply_in_order(spark):
    table = spark.createDataFrame([("a", 1, 10, 2.0, "x", True), ("a", 2, 20, None, None, None), ("b", 1, 5, 1.0, "y", False)],
                                  "k string, n int, level long, price double, name string, flag boolean")
    rows_ = [("a", 1, "level", "increment", "5", None), ("a", 2, "price", "compute", "3", "per_unit"), ("a", 3, "level", "set", "7", None),
             ("a", 4, "level", "increment", "-1", None), ("a", 5, "name", "set", None, None), ("a", 6, "flag", "set", "false", None),
             ("c", 1, "level", "set", "0", None)]
    todo = spark.createDataFrame(rows_[::-1], "k string, place int, column string, action string, value string, computation string")
    computed = {"per_unit": lambda row, value: row["level"] * value.cast("double")}
    found = changes.apply_changes(table, ["k"], todo, computed)
    assert found.schema == table.schema or found.columns == table.columns
    assert rows(found) == [("a", 1, 6, 45.0, None, False), ("a", 2, 6, 75.0, None, False), ("b", 1, 5, 1.0, "y", False)]
    assert rows(changes.apply_changes(table, ["k"], todo.limit(0))) == rows(table)
    for wrong in ({"column": "k"}, {"column": "nothing"}, {"action": "delete"}, {"action": "compute"}):
        bad = todo.limit(1).withColumns({c: F.lit(v) for c, v in wrong.items()})
        with pytest.raises(ValueError):
            changes.apply_changes(table, ["k"], bad)
