"""Price periods and revenue classes on a few rows made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from tests.conftest import at
from tillflow.operators import prices, revenue


def test_price_periods(spark):
    products = spark.createDataFrame([(1, at(0), Decimal(2)), (2, at(5), None), (3, None, Decimal(1))],
                                     "product_id long, updated_at timestamp, price decimal(12,2)")
    captures = spark.createDataFrame([(i, at(m)) for i, m in enumerate([0, 10, 20, 30])], "capture_id long, captured_at timestamp")
    seen = [("a", 0, 0, 0, 1, 3), ("b", 0, 0, 1, 1, 4), ("a", 1, 1, 0, 1, 4), ("a", 2, 2, 0, 1, 5), ("a", 3, 3, 0, 1, 4)]
    priced = spark.createDataFrame([(*r[:5], Decimal(r[5])) for r in seen],
                                   "file_name string, entry_index int, capture_id long, entity_pos int, id long, price decimal(12,2)")
    found = prices.price_history(products, priced, captures).orderBy("valid_from").collect()
    # The last capture at the first moment counts, and a price that comes back starts a new period.
    assert [tuple(r) for r in found] == [(1, at(0), at(20), 4, 2), (1, at(20), at(30), 5, 1), (1, at(30), None, 4, 1)]
    assert prices.price_history(products.limit(0), priced.limit(0), captures).count() == 0


def test_revenue_classes(spark, monkeypatch):
    monkeypatch.setattr(revenue, "CHUNK", 2)
    lines = [("a", 8, 10), ("b", 1, 15), ("c", 1, 5), ("d", 3, None)]
    sales = spark.createDataFrame([([(u, q, None if p is None else Decimal(p)) for u, q, p in lines],)],
                                  "shopping_list array<struct<upc: string, quantity: long, price: decimal(12,2)>>")
    stock = spark.createDataFrame([("a",), ("e",), (None,)], "upc string")
    found = revenue.abc_products(sales, stock).orderBy("position").collect()
    assert [(r.upc, r.position, r.share, r.abc_class) for r in found] == [
        ("a", 1, 0.8, "A"), ("b", 2, 0.95, "B"), ("c", 3, 1.0, "C"), ("d", 4, 1.0, "C"), ("e", 5, 1.0, "C")]
    assert {(r.share, r.abc_class) for r in revenue.abc_products(sales.limit(0), stock).collect()} == {(None, "C")}
