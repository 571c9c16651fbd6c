"""The product catalog built from saved captures of the shop's catalog API.

One capture row is one response of the API; its body lists ``entities``.
The catalog keeps the entities with a usable price per kilogram or litre,
one row per product id (the last values win, the first position is kept),
and gives each product a barcode ``<position>-<12 digits>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import schemas
from tillflow.functions.columns import make_upc, price_per_kg, strip_space, upc_position
from tillflow.operators.ranking import with_global_rank
from tillflow.sources.messages import is_json_object, json_field, json_objects, parse_once

CAPTURE_ORDER = ["file_name", "entry_index", "capture_id", "entity_pos"]
PRODUCT_COLUMNS = ["product_id", "upc", "description", "category", "price", "qty", "price_per_kg"]


def read_har_products(captures: DataFrame) -> DataFrame:
    """One row per element of ``entities`` in every capture body that is one JSON object with such an array."""
    parsed = parse_once(captures, ["capture_id", "file_name", "entry_index"], F.col("content_text"), schemas.CAPTURE_BODY)
    clean = F.col("v._corrupt_record").isNull() & F.col("v.entities").isNotNull()
    bodies = parsed.where(is_json_object() & json_field("entities", "array<variant>").isNotNull()).withColumn(
        "entities", F.when(clean, F.col("v.entities")).otherwise(json_objects("entities", schemas.CAPTURE_ENTITY)))
    return bodies.select(
        "capture_id", "file_name", "entry_index",
        F.posexplode("entities").alias("entity_pos", "e")
    ).select("capture_id", "file_name", "entry_index", "entity_pos",
             F.col("e.id").alias("id"), F.col("e.description").alias("description"),
             F.col("e.label").alias("label"), F.col("e.price").alias("price"),
             F.col("e.unitValue").alias("unitValue"), F.col("e.unitText").alias("unitText"))


def normalize_unit_price(entities: DataFrame) -> DataFrame:
    return entities.select("capture_id", "entity_pos", "label",
                           price_per_kg(F.col("label")).alias("price_per_kg"))


def _qty(unit_value, unit_text):
    return F.when(unit_value.isNull() & unit_text.isNull(), F.lit(None)).otherwise(
        F.concat_ws(" ", unit_value, unit_text))


def _category(file_name):
    return F.regexp_replace(file_name, r"\.har$", "")


def clean_products(entities: DataFrame) -> DataFrame:
    return entities.select(
        "capture_id", "entity_pos", "id", strip_space(F.col("description")).alias("description"),
        _qty(F.col("unitValue"), F.col("unitText")).alias("qty"),
        _category(F.col("file_name")).alias("category"))


def priced_entities(entities: DataFrame) -> DataFrame:
    """Cleaned entities with a non-null, non-zero price per kg, keeping their order columns."""
    cleaned = entities.select(
        "capture_id", "file_name", "entry_index", "entity_pos", "id",
        strip_space(F.col("description")).alias("description"),
        _category(F.col("file_name")).alias("category"), "price",
        _qty(F.col("unitValue"), F.col("unitText")).alias("qty"),
        price_per_kg(F.col("label")).alias("price_per_kg"))
    return cleaned.where(F.col("price_per_kg").isNotNull() & (F.col("price_per_kg") != 0))


def priced_products(entities: DataFrame) -> DataFrame:
    return priced_entities(entities).select(
        "capture_id", "entity_pos", "id", "description", "category", "price", "qty",
        "price_per_kg")


def dedupe_products(priced: DataFrame) -> DataFrame:
    """One row per product id: last values in capture order, first position.

    ``max_by``/``min`` aggregate with partial aggregation; positions come from
    a distributed rank over each id's first appearance.
    """
    order = F.struct(*CAPTURE_ORDER)
    values = F.struct("description", "category", "price", "qty", "price_per_kg")
    per_id = (priced.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max_by(values, order).alias("v"), F.min(order).alias("first")))
    ranked = with_global_rank(per_id, [F.col("first")], "position")
    return ranked.select(F.col("id").alias("product_id"), "position", "v.*")


def assign_upc(deduped: DataFrame, seed: int = 0) -> DataFrame:
    return deduped.withColumn("upc", make_upc(F.col("position"), F.col("product_id"), seed))


def build_catalog(captures: DataFrame, seed: int = 0) -> DataFrame:
    """Captures to catalog rows with positions and barcodes."""
    deduped = dedupe_products(priced_entities(read_har_products(captures)))
    return assign_upc(deduped, seed)


def ingest_catalog(captures: DataFrame, seed: int = 0) -> DataFrame:
    return build_catalog(captures, seed).select(*PRODUCT_COLUMNS)


def refresh_catalog(products: DataFrame, incoming: DataFrame, seed: int = 0) -> DataFrame:
    """Upsert incoming products: known ids keep their barcode, new ones go last.

    ``incoming`` has ``product_id, position`` and the product fields.  New
    ids are numbered after the largest position already in ``products``,
    in the order of their incoming positions.
    """
    current = products.select(*PRODUCT_COLUMNS)
    fields = ["description", "category", "price", "qty", "price_per_kg"]
    known = current.select("product_id")
    updated = current.alias("p").join(incoming.alias("i"), "product_id", "left").select(
        "product_id", F.col("p.upc").alias("upc"),
        *[F.when(F.col("i.position").isNotNull(), F.col(f"i.{f}")).otherwise(F.col(f"p.{f}")).alias(f)
          for f in fields])
    new = incoming.join(known, "product_id", "left_anti")
    # One number: the first free catalog position.
    start = current.agg(F.coalesce(F.max(upc_position(F.col("upc"))) + 1, F.lit(0))).first()[0]
    new_ranked = with_global_rank(new, [F.col("position"), F.col("product_id")], "new_rank")
    new_rows = new_ranked.select(
        "product_id",
        make_upc(F.lit(int(start)) + F.col("new_rank"), F.col("product_id"), seed).alias("upc"),
        *fields)
    return updated.unionByName(new_rows)


def distinct_categories(products: DataFrame) -> DataFrame:
    return products.where(F.col("category").isNotNull()).select("category").distinct()


def list_products(products: DataFrame, n: int = 0) -> DataFrame:
    ordered = products.select(*PRODUCT_COLUMNS).orderBy(upc_position(F.col("upc")), "product_id")
    return ordered.limit(n) if n and n > 0 else ordered
