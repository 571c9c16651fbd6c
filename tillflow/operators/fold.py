"""The store fold: deciding baskets against running stock.

Accepting a basket depends on every earlier decision of its store (a rejected
basket leaves stock for a later, smaller one), and a basket ties its items
together, so the decisions of one store form a sequence.  ``stock_bounds`` finds
the stock at the start of every day without reading that sequence in one task.
Then each store's day is one ordered ``mapInPandas`` pass that keeps only the
items of that day in memory, so the days of a busy store run in parallel.

Event order per store: arrival time, deliveries before baskets at equal
arrival, then ``txn_id`` or ``order_id``.  Opening stock rows sort first.

Rules:

* A basket is accepted when its store has stock rows and every line, in list
  order, names a stocked upc with quantity >= 1 and stock_level >= quantity at
  that moment; a repeated upc sees the earlier lines' decrements.  An empty
  basket is accepted.  Stock may reach 0.
* ``atomic=True``: a rejected basket changes nothing.  ``atomic=False``: lines
  before the first failing one keep their decrements (and any orders they
  raised); the basket is still rejected.  Each store is then one ordered pass.
* After each applied decrement, ``stock_level < rop`` with no open order
  raises one order for ``reorder_quantity`` and sets ``in_restock``.  A day is
  read without knowing whether an order was open when it began; its first order
  of an item is dropped afterwards if one was.
* A delivery succeeds when its item is stocked and quantity > 0: it adds the
  quantity and clears ``in_restock``.  Other deliveries change nothing.

The output is one tagged log: ``decision`` rows per basket, ``order`` rows per
reorder raised, ``delivery`` rows per delivery and ``stock`` rows with each
item's closing state.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions.columns import stable_uuid
from tillflow.operators.stock_bounds import (
    BASKET, BLOCK, DELIVERY, OPENING, PERIOD_KEY, STOCK_KEY, blocks_in_order, first_copies, in_order, pack, period,
    stock_at_starts, total_needs, unpack)
from tillflow.session import new_run_folder
from tillflow.sources.tables import Workspace

#: Key of the row that tells a pass that its store has stock.
HAS_STOCK = ()
#: Units counted of one basket at most, so that they fit the log.
MOST = 1 << 62
#: Reasons of sound baskets: those accepted, and those that only a lack of stock rejected.
SOUND = (None, "insufficient_stock")

EVENT_LINE = T.StructType([
    T.StructField("upc", T.StringType()),
    T.StructField("quantity", T.LongType()),
])

#: An item of which a basket asked for more than there was (``lost``), or of which it took the last.
SHORT_ITEM = T.StructType([
    T.StructField("upc", T.StringType()),
    T.StructField("lost", T.BooleanType()),
])

FOLD_LOG = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("retail_id", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("upc", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("stock_level", T.LongType()),
    T.StructField("in_restock", T.BooleanType()),
    T.StructField("sold", T.LongType()),
    T.StructField("decremented", T.LongType()),
    T.StructField("received", T.LongType()),
    T.StructField("orders", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("short", T.ArrayType(SHORT_ITEM)),
])


def fold_events(transactions: DataFrame, deliveries: DataFrame, later: DataFrame | None = None) -> DataFrame:
    """The union of deliveries and baskets in one event shape; copies named in ``later`` come again, marked so."""
    copy = [] if later is None else [c for c in later.columns if c not in ("txn_id", "retail_id", "arrival")]
    received = deliveries.select(
        "retail_id", "arrival", F.lit(DELIVERY).alias("kind"), F.col("order_id").alias("event_id"),
        "upc", F.col("quantity").cast("bigint"), F.lit(None).cast(T.ArrayType(EVENT_LINE)).alias("lines"))
    baskets = transactions.select(
        "retail_id", "arrival", F.lit(BASKET).alias("kind"), F.col("txn_id").alias("event_id"),
        F.lit(None).cast("string").alias("upc"), F.lit(None).cast("bigint").alias("quantity"),
        F.transform("shopping_list", lambda x: F.struct(
            x["upc"].alias("upc"), x["quantity"].alias("quantity"))).alias("lines"), *copy)
    if later is None:
        return received.unionByName(baskets)
    marks = later.select("retail_id", "arrival", F.lit(BASKET).alias("kind"), F.col("txn_id").alias("event_id"), *copy,
                         F.lit(True).alias("later"))
    return baskets.unionByName(marks, allowMissingColumns=True).unionByName(received, allowMissingColumns=True)


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Opening rows and events in order, those in blocks one by one."""
    columns = ["retail_id", "period", "arrival", "kind", "event_id", "upc", "quantity", "lines",
               "stock_level", "reorder_quantity", "rop"]
    for pdf in batches:
        if "events" not in pdf:
            yield from zip(*(pdf[c].tolist() for c in columns))
            continue
        opening = ["retail_id", "period", "kind", "upc", "stock_level", "reorder_quantity", "rop", "events"]
        for rid, start, kind, upc, level, reorder, rop, block in zip(*(pdf[c].tolist() for c in opening)):
            if kind == BLOCK:
                yield from ((rid, start, *event, None, None, None) for event in unpack(block))
            else:
                yield rid, start, None, kind, None, upc, None, None, level, reorder, rop


def _fold_partition(batches: Iterator[pd.DataFrame], atomic: bool) -> Iterator[pd.DataFrame]:
    out: list[tuple] = []
    key, items = None, {}

    def close_period():
        for upc, it in items.items():
            if upc != HAS_STOCK:
                out.append(("stock", key[0], None, key[1], None, upc, None, it["stock"], it["flag"],
                            it["sold"], it["dec"], it["recv"], it["orders"], None, None))

    for rid, start, arrival, kind, eid, upc, qty, lines, level, reorder, rop in _rows(batches):
        if (rid, start) != key:
            close_period()
            key, items = (rid, start), {}
        if arrival is pd.NaT:
            arrival = None
        if kind == OPENING and upc is None:
            items[HAS_STOCK] = {}
        elif kind == OPENING:
            items[upc] = {"stock": int(level), "reorder": int(reorder), "rop": float(rop),
                          "flag": None, "sold": 0, "dec": 0, "recv": 0, "orders": 0}
        elif kind == DELIVERY:
            _apply_delivery(rid, eid, arrival, upc, qty, items, out)
        else:
            _apply_basket(rid, eid, arrival, lines, items, atomic, out)
        if len(out) >= 4096:
            yield pd.DataFrame(out, columns=FOLD_LOG.fieldNames())
            out.clear()
    close_period()
    if out:
        yield pd.DataFrame(out, columns=FOLD_LOG.fieldNames())


def _apply_delivery(store, order_id, arrival, upc, qty, items, out):
    qty = None if qty is None or pd.isna(qty) else int(qty)
    it = items.get(upc)
    ok = it is not None and qty is not None and qty > 0
    if ok:
        it["stock"] += qty
        it["recv"] += qty
        it["flag"] = False
    out.append(("delivery", store, order_id, arrival, ok, upc, qty, None, None, None, None, None,
                None, None, None))


def _reason(lines, items) -> str:
    """Why a basket that was not accepted was rejected."""
    if not items:
        return "unknown_store"
    if any(line["upc"] not in items for line in lines):
        return "unknown_item"
    return "bad_quantity" if total_needs(lines) is None else "insufficient_stock"


def _apply_basket(store, txn_id, arrival, lines, items, atomic, out):
    lines = [] if lines is None else list(lines)
    ok = bool(items)
    # Pending state of the touched items; committed on acceptance (atomic) or
    # line by line (non-atomic).
    pending: dict = {}
    orders: list = []
    uncovered = None
    if ok:
        for line in lines:
            upc, qty = line["upc"], line["quantity"]
            it = items.get(upc)
            if it is None or qty is None or pd.isna(qty) or int(qty) < 1:
                ok = False
                break
            qty = int(qty)
            cur = pending.get(upc)
            if cur is None:
                cur = pending[upc] = {"stock": it["stock"], "flag": it["flag"], "dec": 0,
                                      "orders": 0}
            if cur["stock"] < qty:
                ok, uncovered = False, upc
                break
            cur["stock"] -= qty
            cur["dec"] += qty
            if cur["stock"] < it["rop"] and not cur["flag"]:
                orders.append((upc, it["reorder"], cur["flag"]))
                cur["flag"] = True
                cur["orders"] += 1
    reason = None if ok else _reason(lines, items)
    sound = reason in SOUND
    if ok:
        short = [{"upc": upc, "lost": False} for upc, cur in pending.items() if cur["stock"] <= 0]
    else:
        short = [{"upc": upc, "lost": True} for upc, n in total_needs(lines).items() if n > items[upc]["stock"]] if sound else []
    if ok or not atomic:
        for upc, cur in pending.items():
            it = items[upc]
            it["stock"], it["flag"] = cur["stock"], cur["flag"]
            it["dec"] += cur["dec"]
            it["orders"] += cur["orders"]
            if ok:
                it["sold"] += cur["dec"]
        for upc, reorder, flag in orders:
            out.append(("order", store, txn_id, arrival, None, upc, reorder, None, flag,
                        None, None, None, None, None, None))
    out.append(("decision", store, txn_id, arrival, ok, uncovered if sound else None,
                min(sum(int(line["quantity"]) for line in lines), MOST) if sound else None, None, None, None, None,
                None, None, reason, short or None))


def fold_stores(transactions: DataFrame, deliveries: DataFrame, stock: DataFrame,
                atomic: bool = True, partitions: int | None = None, one_day: bool = False,
                later: DataFrame | None = None) -> DataFrame:
    """Run the store fold and return its tagged log (see module doc), which is stored.

    ``transactions`` has each basket once, or all its copies if ``later`` names those that do not count.
    The copies are then dropped where a day's events meet, so no basket moves only for that.

    ``one_day`` says that all events are of one day, so that the given stock is the day's opening stock.
    """
    by_day = atomic and not one_day
    run = Workspace(stock.sparkSession, new_run_folder(stock.sparkSession, "fold"))
    stock = stock.dropDuplicates(STOCK_KEY)
    start = period(F.col("arrival") if by_day else F.lit(None).cast("timestamp"))
    events = fold_events(transactions, deliveries, later).withColumn("period", start)
    if by_day:
        events = blocks = run.write("blocks", pack(events, partitions))
        levels = stock_at_starts(blocks, stock, partitions)
    else:
        events = run.write("events", first_copies(events, partitions))
        levels = stock.select(*STOCK_KEY, start.alias("period"), F.col("stock_level").cast("long"))
    policy = stock.select(*STOCK_KEY, F.col("reorder_quantity").cast("long"), F.col("rop").cast("double"))
    stocked = events.select(*PERIOD_KEY).distinct().join(stock.select("retail_id"), "retail_id", "left_semi")
    opening = levels.join(policy, STOCK_KEY).unionByName(stocked, allowMissingColumns=True) \
        .withColumn("kind", F.lit(OPENING))
    if by_day:
        ordered = blocks_in_order(blocks.drop("needs", "totals").unionByName(opening, allowMissingColumns=True), partitions)
    else:
        ordered = in_order(events.unionByName(opening, allowMissingColumns=True), partitions)
    log = run.write("log", ordered.mapInPandas(lambda it: _fold_partition(it, atomic), FOLD_LOG))
    return log.where(F.col("tag").isin("decision", "delivery")).unionByName(
        run.write("joined", _joined_periods(log, stock, start)))


def _joined_periods(log: DataFrame, stock: DataFrame, start: Column) -> DataFrame:
    """Orders and closing stock from the logs of all periods, without orders for items already on order."""
    items = log.where(F.col("tag") == "stock")
    earlier = Window.partitionBy(*STOCK_KEY).orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    on_order = items.select(*STOCK_KEY, F.col("arrival").alias("period"),
                            F.last("in_restock", ignorenulls=True).over(earlier).alias("flag")) \
        .join(stock.select(*STOCK_KEY, "in_restock"), STOCK_KEY) \
        .where(F.coalesce("flag", "in_restock")).select(*STOCK_KEY, "period", F.lit(True).alias("unsure"))
    raised = log.where(F.col("tag") == "order").withColumn("period", start) \
        .withColumn("unsure", F.col("in_restock").isNull()) \
        .join(on_order, [*STOCK_KEY, "period", "unsure"], "left_anti") \
        .withColumn("in_restock", F.lit(None).cast("boolean")).select(*FOLD_LOG.fieldNames())
    last_flag = F.max(F.when(F.col("in_restock").isNotNull(), F.struct("arrival", "in_restock")))
    totals = items.groupBy(*STOCK_KEY).agg(last_flag["in_restock"].alias("flag"), *(
        F.sum(c).alias(c) for c in ("sold", "decremented", "received")))
    counts = raised.groupBy(*STOCK_KEY).agg(F.count("*").alias("orders"))
    closing = stock.select(*STOCK_KEY, "stock_level", "in_restock") \
        .join(totals, STOCK_KEY, "left").join(counts, STOCK_KEY, "left") \
        .na.fill(0, ["sold", "decremented", "received", "orders"])
    values = {"tag": F.lit("stock"), "in_restock": F.coalesce("flag", "in_restock"),
              "stock_level": F.col("stock_level") + F.col("received") - F.col("decremented")}
    kept = {*STOCK_KEY, "sold", "decremented", "received", "orders"}
    closing = closing.select(*(
        (values[f.name] if f.name in values else F.col(f.name) if f.name in kept else F.lit(None))
        .cast(f.dataType).alias(f.name) for f in FOLD_LOG))
    return raised.unionByName(closing)


def decisions(log: DataFrame) -> DataFrame:
    return log.where(F.col("tag") == "decision").select(
        F.col("event_id").alias("txn_id"), "retail_id", "arrival", "accepted")


def reasons(log: DataFrame) -> DataFrame:
    """Each basket's decision, with the reason if it was rejected."""
    return log.where(F.col("tag") == "decision").select(F.col("event_id").alias("txn_id"), "accepted", "reason")


def sound_decisions(log: DataFrame) -> DataFrame:
    """Decisions on sound baskets, which only a lack of stock can reject.

    ``units`` is what a basket asked for, ``uncovered`` the item of the first line that
    stock did not cover, and ``short`` has each item that it lacked or used up.
    """
    return log.where((F.col("tag") == "decision") & (F.col("accepted") | (F.col("reason") == "insufficient_stock"))).select(
        F.col("event_id").alias("txn_id"), "retail_id", "arrival", "accepted", F.col("quantity").alias("units"),
        F.col("upc").alias("uncovered"), "short")


def orders(log: DataFrame) -> DataFrame:
    """Reorder requests raised by the fold, with repeatable ids."""
    return log.where(F.col("tag") == "order").select(
        stable_uuid(F.col("retail_id"), F.col("upc"), F.col("event_id"),
                    namespace="reorder").alias("order_id"),
        "retail_id", "upc", "quantity", F.col("event_id").alias("txn_id"), "arrival")


def closing_stock(log: DataFrame) -> DataFrame:
    return log.where(F.col("tag") == "stock").select(
        "retail_id", "upc", "stock_level", "in_restock", "sold", "decremented", "received",
        "orders")


def delivery_outcomes(log: DataFrame) -> DataFrame:
    return log.where(F.col("tag") == "delivery").select(
        F.col("event_id").alias("order_id"), "retail_id", "upc", "quantity", "arrival",
        F.col("accepted").alias("applied"))


def rejection_reasons(log: DataFrame) -> DataFrame:
    """Why each rejected basket was rejected.

    ``unknown_store`` (the store has no stock rows), else ``unknown_item`` (a
    line names an item the store does not stock), else ``bad_quantity`` (a
    line's quantity is missing or below 1), else ``insufficient_stock`` (the
    stock at that moment did not cover a line).
    """
    return log.where((F.col("tag") == "decision") & ~F.col("accepted")).select(
        F.col("event_id").alias("txn_id"), "retail_id", "arrival", "reason")
