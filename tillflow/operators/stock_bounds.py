"""Stock of every item at the start of every period, found with little ordered work.

Whether a basket is accepted depends on all earlier decisions of its store.  To
decide most of one store's baskets in parallel, its events are cut into periods,
and every period is read with two balances for each item: a low one that counts
undecided baskets as accepted, and a high one that counts them as rejected.  The
true stock lies between them.  A basket that the low balance covers is accepted;
one that the high balance does not cover is rejected.

Each round carries the changes of all periods forward, which brings the two
balances closer.  After a fixed number of rounds, one ordered pass for each store
settles the rest: it reads the undecided baskets with the net changes between
them, and one row for each period.

Every round needs all events next to the balances of their period.  So the events
are put in order once and packed into compressed blocks, which take a fraction of
the space when they move again.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPENING, DELIVERY, BASKET, BLOCK = 0, 1, 2, 3
STOCK_KEY = ["retail_id", "upc"]
PERIOD_KEY = ["retail_id", "period"]

#: Events of one period in their order: ``needs`` has what can change the stock, ``events`` has all of them.
#: A period's last block has the ``totals`` of each item that the period names.
BLOCKS = "retail_id string, period timestamp, kind int, place long, needs binary, events binary, totals string"
#: Units of an item that the baskets of a period need, and units it receives.
TOTALS = "array<struct<upc: string, needed: decimal(38,0), received: decimal(38,0)>>"
#: Events in a block; a task reads up to 10,000 blocks at once.
BLOCK_EVENTS = 100

#: What a period does to an item: stock x becomes at least max(x + low_change, floor)
#: and at most x + high_change.  ``level`` is the item's stock before all periods.
CHANGES = ("retail_id string, period timestamp, upc string, level long, low_change long, floor long, "
           "high_change long")

#: What the rounds leave to the ordered pass: an undecided basket, or the end of a period with all its items.
#: ``change`` is what decided events did to the item since its last mention.
REST = ("retail_id string, period timestamp, place long, ends boolean, "
        "lines array<struct<upc: string, level: long, needed: long, change: long>>")
STARTS = "retail_id string, period timestamp, upc string, stock_level long"
#: Readings of all periods before the ordered pass.
ROUNDS = 4


def period(arrival: Column) -> Column:
    """The day of an arrival; events without one come first."""
    return F.coalesce(F.date_trunc("day", arrival), F.lit("1900-01-01").cast("timestamp"))


def in_order(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each store's period in one partition, its events in their order."""
    parts = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return events.repartition(parts, *PERIOD_KEY).sortWithinPartitions(
        *PERIOD_KEY, F.col("arrival").asc_nulls_first(), "kind", "event_id")


def first_copies(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """The events without those that a row marked ``later`` names, and without rows read twice.

    Each store's period is put in one partition, where `in_order` leaves it.
    """
    if "later" not in events.columns:
        return events
    parts = partitions or int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    content = ["upc", "quantity", "lines"]
    same = [*PERIOD_KEY, "arrival", "kind", "event_id", *(c for c in events.columns if c not in (
        *PERIOD_KEY, "arrival", "kind", "event_id", "later", *content))]
    return events.repartition(parts, *PERIOD_KEY).groupBy(*same).agg(
        F.max("later").alias("later"), *(F.min(c).alias(c) for c in content)) \
        .where("later is null").select(*PERIOD_KEY, "arrival", "kind", "event_id", *content)


def total_needs(lines) -> dict | None:
    """Units of each item that a basket needs; None if a line has no item or no valid quantity."""
    needs: dict = {}
    for line in lines if lines is not None else ():
        upc, quantity = line["upc"], line["quantity"]
        if upc is None or quantity is None or pd.isna(quantity) or quantity < 1:
            return None
        needs[upc] = needs.get(upc, 0) + int(quantity)
    return needs


def _packed(values: list) -> bytes:
    return zlib.compress(json.dumps(values, separators=(",", ":")).encode())


def _unpacked(block: bytes) -> list:
    return json.loads(zlib.decompress(block))


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of events that come in their order."""
    columns = ["retail_id", "period", "arrival", "kind", "event_id", "upc", "quantity", "lines"]
    names = ["retail_id", "period", "kind", "place", "needs", "events", "totals"]
    key, place, needs, events, totals, out = None, 0, [], [], {}, []

    def close_block(last: bool) -> None:
        if events:
            of_period = json.dumps([{"upc": u, "needed": n, "received": r} for u, (n, r) in totals.items()]) if last else None
            out.append((*key, BLOCK, place, _packed(needs), _packed(events), of_period))
            needs.clear()
            events.clear()
        if last:
            totals.clear()

    for batch in batches:
        for store, start, arrival, kind, event_id, upc, quantity, text in zip(*(batch[c].tolist() for c in columns)):
            lines = [{"upc": u, "quantity": None if n is None else int(n)} for u, n in json.loads(text or "[]")]
            if (store, start) != key or len(events) == BLOCK_EVENTS:
                close_block((store, start) != key)
                key, place = (store, start), place + 1
            quantity = None if pd.isna(quantity) else int(quantity)
            if kind == BASKET:
                needed = total_needs(lines)
                if needed:
                    needs.append(needed)
                for line in lines:
                    if line["upc"] is not None:
                        totals.setdefault(line["upc"], [0, 0])
                for item, units in (needed or {}).items():
                    totals[item][0] += units
            elif upc is not None:
                received = totals.setdefault(upc, [0, 0])
                if quantity is not None and quantity > 0:
                    needs.append([upc, quantity])
                    received[1] += quantity
            events.append([None if pd.isna(arrival) else arrival.value // 1000, kind, event_id, upc, quantity,
                           [[x["upc"], x["quantity"]] for x in lines]])
        if out:
            yield pd.DataFrame(out, columns=names)
            out.clear()
    close_block(True)
    if out:
        yield pd.DataFrame(out, columns=names)


def pack(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """The events as `BLOCKS`, first copies only (see `first_copies`).

    Lines move as text, which takes less space than nested rows.
    """
    text = F.to_json(F.transform("lines", lambda x: F.array(x["upc"], x["quantity"].cast("string"))))
    events = first_copies(events.withColumn("lines", text), partitions)
    return in_order(events, partitions).mapInPandas(_pack, BLOCKS)


def unpack(block: bytes) -> Iterator[tuple]:
    """Arrival, kind, id, item, quantity and lines of a block's events."""
    for arrival, kind, event_id, upc, quantity, lines in _unpacked(block):
        yield (None if arrival is None else pd.Timestamp(arrival, unit="us"), kind, event_id, upc, quantity,
               [{"upc": u, "quantity": n} for u, n in lines])


def blocks_in_order(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each period's opening rows and then its blocks, in one partition."""
    parts = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *PERIOD_KEY).sortWithinPartitions(*PERIOD_KEY, "kind", "place")


class _Balance:
    """Low and high balance of one item in a period, and the changes since its start."""

    __slots__ = ("level", "least", "low", "high", "low_change", "floor", "high_change", "told")

    def __init__(self, level: int, low: int, high: int):
        self.level, self.low, self.high = level, low, high
        self.least = self.floor = min(0, level)
        self.low_change = self.high_change = self.told = 0

    def add(self, quantity: int) -> None:
        self.low += quantity
        self.high += quantity
        self.low_change += quantity
        self.floor += quantity
        self.high_change += quantity

    def take(self, quantity: int, certain: bool) -> None:
        self.low = max(self.least, self.low - quantity)
        self.low_change -= quantity
        self.floor = max(self.least, self.floor - quantity)
        if certain:
            self.high -= quantity
            self.high_change -= quantity

    def mention(self, upc: str, needed: int) -> dict:
        change, self.told = self.high_change - self.told, self.high_change
        return {"upc": upc, "level": self.level, "needed": needed, "change": change}


def _read_periods(batches: Iterator[pd.DataFrame], last: bool) -> Iterator[pd.DataFrame]:
    """The changes of each period, from its events and the balances at its start; in the last round, the rest."""
    columns = ["retail_id", "period", "kind", "upc", "level", "low", "high", "needs"]
    names = ["retail_id", "period", "place", "ends", "lines"] if last else \
        ["retail_id", "period", "upc", "level", "low_change", "floor", "high_change"]
    key, items, place, out = None, {}, 0, []

    def close_period() -> None:
        if items and last:
            out.append((*key, place, True, [b.mention(upc, 0) for upc, b in items.items()]))
        elif items:
            out.extend((*key, upc, b.level, b.low_change, b.floor, b.high_change) for upc, b in items.items())

    for batch in batches:
        for store, start, kind, upc, level, low, high, block in zip(*(batch[c].tolist() for c in columns)):
            if (store, start) != key:
                close_period()
                key, items, place = (store, start), {}, 0
            if kind == OPENING:
                items[upc] = _Balance(int(level), int(low), int(high))
                continue
            for needs in _unpacked(block):
                if isinstance(needs, list):
                    if needs[0] in items:
                        items[needs[0]].add(needs[1])
                    continue
                if any(u not in items or n > items[u].high for u, n in needs.items()):
                    continue
                certain = all(n <= items[u].low for u, n in needs.items())
                if last and not certain:
                    out.append((*key, place, False, [items[u].mention(u, n) for u, n in needs.items()]))
                    place += 1
                for u, n in needs.items():
                    items[u].take(n, certain)
        if out:
            yield pd.DataFrame(out, columns=names)
            out.clear()
    close_period()
    if out:
        yield pd.DataFrame(out, columns=names)


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide the undecided baskets in order; the stock of every item at the start of each period."""
    store, stock, starts, out = None, {}, {}, []
    for batch in batches:
        for retail_id, start, ends, lines in zip(*(batch[c].tolist() for c in ("retail_id", "period", "ends", "lines"))):
            if retail_id != store:
                store, stock, starts = retail_id, {}, {}
            for line in lines:
                upc = line["upc"]
                now = stock.get(upc, line["level"])
                starts.setdefault(upc, now)
                stock[upc] = now + line["change"]
            if ends:
                out.extend((store, start, upc, level) for upc, level in starts.items())
                starts = {}
            elif all(line["needed"] <= stock[line["upc"]] for line in lines):
                for line in lines:
                    stock[line["upc"]] -= line["needed"]
        if out:
            yield pd.DataFrame(out, columns=["retail_id", "period", "upc", "stock_level"])
            out.clear()


def _first_changes(blocks: DataFrame, stock: DataFrame) -> DataFrame:
    """Changes of all periods while no basket is decided."""
    sums = blocks.where("totals is not null").select(*PERIOD_KEY, F.inline(F.from_json("totals", TOTALS)))
    return sums.join(stock.select(*STOCK_KEY, F.col("stock_level").cast("long").alias("level")), STOCK_KEY).select(
        *PERIOD_KEY, "upc", "level", (F.col("received") - F.col("needed")).cast("decimal(28,0)").alias("low_change"),
        F.least(F.lit(0), "level").cast("long").alias("floor"), F.col("received").cast("long").alias("high_change"))


def _balances(changes: DataFrame) -> DataFrame:
    """Low and high balance of each item at the start of each period that touches it."""
    periods = Window.partitionBy(*STOCK_KEY).orderBy("period")
    before = periods.rowsBetween(Window.unboundedPreceding, -1)
    upto = periods.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = changes.withColumn("total", F.sum("low_change").over(upto))
    lifted = total.withColumn("lift", F.max(F.col("floor") - F.col("total")).over(before))
    return lifted.select(
        *PERIOD_KEY, "upc", "level",
        (F.col("total") - F.col("low_change") + F.greatest("level", "lift")).cast("long").alias("low"),
        (F.col("level") + F.coalesce(F.sum("high_change").over(before), F.lit(0))).cast("long").alias("high"))


def stock_at_starts(blocks: DataFrame, stock: DataFrame, partitions: int | None = None) -> DataFrame:
    """``retail_id, period, upc, stock_level``: the true stock at the start of each period that touches the item.

    ``blocks`` hold the packed deliveries and baskets; these should be stored, since
    every round reads them.  ``stock`` has one row for each store item.
    """
    changes = _first_changes(blocks, stock)
    for left in reversed(range(ROUNDS)):
        opening = _balances(changes).withColumn("kind", F.lit(OPENING))
        periods = blocks_in_order(blocks.drop("events", "totals").unionByName(opening, allowMissingColumns=True), partitions)
        changes = periods.mapInPandas(lambda rows, last=left == 0: _read_periods(rows, last), CHANGES if left else REST)
    parts = partitions or int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return changes.repartition(parts, "retail_id").sortWithinPartitions("retail_id", "period", "place") \
        .mapInPandas(_settle, STARTS)
