"""Warehouse reservations and dispatch, provisioning, and table changes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, stock_df
from tillflow import schemas
from tillflow.operators import provisioning as prov
from tillflow.operators import tables
from tillflow.plans.catalog import seed_table
from tillflow.plans.provisioning import scan_table
from tillflow.sources.tables import Workspace


def _warehouse(spark, rows):
    data = [(u, "d", "c", None, None, None, s, 0, 0.0, False, 1) for u, s in rows]
    return spark.createDataFrame(data, schemas.WAREHOUSE_STOCK)


def _catalog(spark, categories):
    rows = [(i, f"{i}-00000000000{i}", f"p{i}", c, None, None, None)
            for i, c in enumerate(categories)]
    return spark.createDataFrame(rows, schemas.PRODUCT)


def test_exact_band_and_policy(spark):
    bands = spark.createDataFrame([("fixed", 15, 15)], schemas.CATEGORY_BAND)
    products = _catalog(spark, ["fixed", "fixed", "fixed"])
    stores = spark.createDataFrame([("s1", "alba", "n", None, None)], schemas.STORE)
    stock = prov.provision_store_stock(stores, stock_df(spark, []).limit(0), products, bands).collect()
    assert len(stock) == 3
    assert {(r.stock_level, r.reorder_quantity, r.rop, r.in_restock, r.lead_time) for r in stock} == {
        (15, 15, 7.5, False, 1)}
    wh = prov.provision_warehouse_stock(products, bands).collect()
    assert {(r.stock_level, r.reorder_quantity, r.rop) for r in wh} == {(1500, 1500, 750.0)}


def test_unknown_category_fails(spark):
    bands = spark.createDataFrame([("fixed", 15, 15)], schemas.CATEGORY_BAND)
    with pytest.raises(Exception, match="no quantity band"):
        prov.attach_category_bands(_catalog(spark, ["fixed", "other"]), bands).collect()


@pytest.mark.parametrize("n, size", [(0, 3), (-1, 3), (9, 3), (2, 2)])
def test_assortment_sizes(spark, n, size):
    stores = spark.createDataFrame([(f"s{i}", "alba", "n", None, None) for i in range(5)],
                                   schemas.STORE)
    for random in (True, False):
        picked = prov.select_assortment(stores, _catalog(spark, ["c"] * 3), n, random).collect()
        per_store = {}
        for r in picked:
            per_store.setdefault(r.retail_id, set()).add(r.upc)
        assert len(per_store) == 5 and all(len(v) == size for v in per_store.values())
    first = prov.select_assortment(stores, _catalog(spark, ["c"] * 3), 2, False).collect()
    assert {r.upc for r in first} == {"0-000000000000", "1-000000000001"}


def test_random_assortment_is_repeatable_and_varied(spark):
    stores = spark.createDataFrame([(f"s{i}", "alba", "n", None, None) for i in range(20)],
                                   schemas.STORE)
    products = _catalog(spark, ["c"] * 50)
    one = sorted(prov.select_assortment(stores, products, 10, True, seed=3).collect())
    two = sorted(prov.select_assortment(stores, products, 10, True, seed=3).collect())
    assert one == two
    sets = {}
    for r in one:
        sets.setdefault(r.retail_id, set()).add(r.upc)
    assert len({frozenset(v) for v in sets.values()}) > 1


def test_opening_quantities_stay_in_band(spark):
    bands = spark.createDataFrame([("c", 10, 20)], schemas.CATEGORY_BAND)
    stores = spark.createDataFrame([(f"s{i}", "alba", "n", None, None) for i in range(30)],
                                   schemas.STORE)
    products = _catalog(spark, ["c"] * 12)
    q = prov.opening_stock(prov.select_assortment(stores, products, 10), products, bands, 1)
    values = [r.quantity for r in q.collect()]
    assert len(values) == 300 and min(values) >= 10 and max(values) <= 20
    assert len(set(values)) > 1


def test_nesting_round_trip(spark):
    stock = stock_df(spark, [("shop", "A", 100, 100, 50, False, 1), ("shop", "B", 100, 100, 50, False, 1)])
    nested = prov.nest_inventories(stock)
    assert nested.count() == 1
    assert sorted(prov.flatten_inventories(nested).collect()) == sorted(stock.collect())


def test_set_delete_and_update(spark):
    stock = stock_df(spark, [("s1", "A", 0, 10, 5, False, 1), ("s1", "B", 3, 10, 5, True, 1),
                             ("s2", "A", 7, 10, 5, False, 1)])
    assert {r.stock_level for r in tables.set_stock_level(stock).collect()} == {100}
    only = {(r.retail_id, r.upc): r.stock_level
            for r in tables.set_stock_level(stock, upc="A", quantity=5).collect()}
    assert only == {("s1", "A"): 5, ("s1", "B"): 3, ("s2", "A"): 5}
    kept = {(r.retail_id, r.upc) for r in tables.delete_rows(stock).collect()}
    assert kept == {("s1", "B"), ("s2", "A")}
    unknown = stock.withColumn("in_restock", F.lit(None).cast("boolean"))
    assert tables.delete_rows(unknown).count() == 3
    ids = tables.inventories_for(stock, ["s2", "s2", "nope"]).collect()
    assert [r.retail_id for r in ids] == ["s2"]


def test_missing_table_reads_empty(spark, scratch):
    missing = scan_table(spark, os.path.join(scratch, "nothing-here"), "s1")
    assert missing.count() == 0 and missing.columns == ["retail_id", "upc", "stock_level"]
    present = scan_table(spark, os.path.join(data_dir("sf0.001"), "stock_levels.parquet"), "nope")
    assert present.count() == 0


def test_seed_only_into_empty_table(spark, scratch):
    ws = Workspace(spark, scratch)
    first = spark.createDataFrame([("c1", "a", "b", True)], schemas.CUSTOMER)
    second = spark.createDataFrame([("c2", "a", "b", False)], schemas.CUSTOMER)
    ws.write("customers", first.limit(0))
    assert [r.client_id for r in seed_table(ws, "customers", first).collect()] == ["c1"]
    assert [r.client_id for r in seed_table(ws, "customers", second).collect()] == ["c1"]
    flags = spark.createDataFrame([("x", None, "s", v) for v in ["True", "false", "TRUE", "yes", None]],
                                  schemas.SHOPPER)
    assert [r.loyalty_card for r in tables.typed_customers(flags).collect()] == [
        True, False, True, None, None]


def test_nested_item_update_matches_flat_update(spark):
    stock = stock_df(spark, [("s1", "A", 0, 10, 5, False, 1), ("s1", "B", 3, 10, 5, True, 1),
                             ("s2", "A", 7, 10, 5, False, 1)])
    nested = prov.nest_inventories(stock)
    changed = prov.update_nested_items(nested, lambda item: item["upc"] == "A", stock_level=5)
    flat = sorted((r.retail_id, r.upc, r.stock_level)
                  for r in prov.flatten_inventories(changed).collect())
    want = sorted((r.retail_id, r.upc, r.stock_level)
                  for r in tables.set_stock_level(stock, upc="A", quantity=5).collect())
    assert flat == want


def test_nested_increments_and_lookup(spark):
    # Made-up shop holding two items of quantity 100.
    stock = stock_df(spark, [("shop", "A", 100, 100, 50, False, 1), ("shop", "B", 100, 100, 50, False, 1)])
    nested = prov.nest_inventories(stock)
    first = lambda item: item["upc"] == "A"
    up = nested
    for _ in range(10):
        up = prov.update_nested_items(up, first, stock_level=lambda item: item["stock_level"] + 1)
    assert prov.find_nested_item(up, "shop", "A").collect()[0].stock_level == 110
    down = up
    for _ in range(10):
        down = prov.update_nested_items(down, first, stock_level=lambda item: item["stock_level"] - 1)
    levels = {r.upc: r.stock_level for r in prov.flatten_inventories(down).collect()}
    assert levels == {"A": 100, "B": 100}
    assert prov.find_nested_item(down, "shop", "Z").count() == 0
    assert prov.find_nested_item(down, "other", "A").count() == 0
