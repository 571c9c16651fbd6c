"""Catalog captures and store-finder pages."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import at
from tillflow import schemas
from tillflow.functions.columns import price_per_kg
from tillflow.operators import catalog

LABELS = [
    ("Euro 2,49 / l ", Decimal("2.4900")), ("Euro 11,95 / kg ", Decimal("11.9500")),
    ("Euro 0,02 / g", Decimal("20.0000")), ("Euro 0,01 / ml", Decimal("10.0000")),
    ("Euro 1,35 / hg", Decimal("13.5000")), ("Euro 4,00 / m", Decimal("4.0000")),
    ("Euro 0,99 / pz", None), ("Euro 0,00 / kg", Decimal("0.0000")), ("Euro 3 / kg", None),
    (" Euro 1,00 / kg", None), ("Euro 1.234,50 / kg", None), ("EURO 1,22 / KG", None),
    ("", None), (None, None),
]


def test_unit_price_labels(spark):
    df = spark.createDataFrame([(label,) for label, _ in LABELS], "label string")
    got = [r.p for r in df.select(price_per_kg(F.col("label")).alias("p")).collect()]
    assert got == [want for _, want in LABELS]


def _entity(i, label="Euro 1,00 / kg", description="thing", price=1.0):
    return {"id": i, "description": description, "label": label, "price": price,
            "unitValue": "1", "unitText": "kg", "brand": None, "tags": []}


def _captures(spark, bodies):
    """bodies: (capture_id, file_name, entry_index, text)."""
    rows = [(cid, f, e, "https://shop.example/api", 200, "application/json", at(0), text)
            for cid, f, e, text in bodies]
    return spark.createDataFrame(rows, schemas.CAPTURE)


def test_dedupe_last_values_first_position(spark):
    # Made-up captures: a.har lists 7 and 8, b.har lists 7 again and 8 priced per piece.
    a = json.dumps({"entities": [_entity(7, description=" seven\t"), _entity(8, price=2.0)]})
    b = json.dumps({"entities": [_entity(7, label="Euro 3,00 / kg", price=3.0),
                                 _entity(8, label="Euro 0,50 / pz")]})
    truncated = a[: len(a) // 2]
    captures = _captures(spark, [(1, "b.har", 0, b), (2, "a.har", 0, a), (3, "a.har", 1, truncated),
                                 (4, "a.har", 2, None), (5, "a.har", 3, "[1, 2]")])
    built = {r.product_id: r for r in catalog.build_catalog(captures).collect()}
    assert set(built) == {7, 8}
    assert built[7].category == "b" and built[7].price == Decimal("3.00")
    assert built[7].upc.startswith("0-") and built[8].upc.startswith("1-")
    assert built[8].category == "a" and built[8].price == Decimal("2.00")
    assert all(re.fullmatch(r"\d+-\d{12}", r.upc) for r in built.values())
    again = {r.product_id: r.upc for r in catalog.build_catalog(captures).collect()}
    assert again == {k: v.upc for k, v in built.items()}
    cleaned = catalog.clean_products(catalog.read_har_products(captures))
    assert {r.description for r in cleaned.collect()} >= {"seven", "thing"}


def test_refresh_keeps_barcodes_and_appends(spark):
    products = spark.createDataFrame(
        [(7, "4-000000000007", "old", "a", Decimal("1.00"), "1 kg", Decimal("1.0000"))],
        schemas.PRODUCT)
    incoming = spark.createDataFrame(
        [(7, 1, "new", "b", Decimal("2.00"), "1 kg", Decimal("2.0000")),
         (9, 0, "nine", "b", Decimal("9.00"), "1 kg", Decimal("9.0000"))],
        "product_id long, position long, description string, category string,"
        " price decimal(12,2), qty string, price_per_kg decimal(18,4)")
    out = {r.product_id: r for r in catalog.refresh_catalog(products, incoming).collect()}
    assert out[7].upc == "4-000000000007" and out[7].description == "new"
    assert out[9].upc.startswith("5-")


PAGE = """<div><strong>Shop A</strong><br />
  [ <a href="#">Guarda la Mappa</a> ] <br />
  VIA UNO 1 <br />
</div>
<div><strong>Shop B &amp; Co</strong><br />
  [ <a href="#">Guarda la Mappa</a> ] <br />
  VIA DUE, 2<br />
  Telefono: 022 222   </div> <br />
<div><strong>Shop B &amp; Co</strong><br />
  [ <a href="#">Guarda la Mappa</a> ] <br />
  VIA DUE, 2<br />
  Telefono: 022 222   </div> <br />
"""

INDEX = ('<a href="shop-x.htm">x</a><a href="negozi-alba.htm">Alba</a>'
         '<a href="negozi-monte-alto.htm">M</a><a href="negozi-Alba.htm">A</a>'
         '<a href="negozi-.htm">all</a><a href="about.htm">about</a>')


@pytest.fixture()
def pages(spark):
    rows = [(1, "index.htm", at(0), INDEX), (2, "negozi-alba.htm", at(1), PAGE),
            (3, "negozi-alba.htm", at(0), "<strong>Old</strong>"),
            (4, "negozi-zeta.htm", at(1), PAGE), (5, "negozi-monte-alto.htm", at(1), "<p>none</p>")]
    return spark.createDataFrame(rows, schemas.STORE_PAGE)


def test_bodies_are_read_strictly_and_element_by_element(spark):
    # Made-up bodies: text behind the object, elements that are no objects, a field of another type, no array.
    bodies = ['{"entities": [{"id": 1}]} trailing', '{"entities": [{"id": 2}]} {"entities": [{"id": 3}]}', '[{"entities": [{"id": 4}]}]',
              '{"entities": [{"id": 6, "price": 1.5}, 7, null, {"id": "x", "label": "l"}]}', '{"entities": {"id": 8}}', '{"entities": []}',
              ' {"entities": [{"id": 9, "tags": [1]}, null]} ', '{"entities": null}', "null", "", None]
    captures = _captures(spark, [(i, "a.har", i, text) for i, text in enumerate(bodies)])
    found = sorted((r.capture_id, r.entity_pos, r.id, r.price, r.label) for r in catalog.read_har_products(captures).collect())
    assert found == [(3, 0, 6, Decimal("1.50"), None), (3, 1, None, None, None), (3, 2, None, None, None), (3, 3, None, None, "l"),
                     (6, 0, 9, None, None), (6, 1, None, None, None)]
