"""Catalog and store-directory jobs over saved captures and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators import catalog, directory
from tillflow.plans.inputs import Inputs
from tillflow.session import new_run_folder
from tillflow.sources.tables import Workspace


def _entities(spark: SparkSession, root: str) -> DataFrame:
    return catalog.read_har_products(Inputs(spark, root).table("captures"))


def read_har_products(spark: SparkSession, root: str) -> DataFrame:
    return _entities(spark, root)


def normalize_unit_price(spark: SparkSession, root: str) -> DataFrame:
    return catalog.normalize_unit_price(_entities(spark, root))


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    return catalog.clean_products(_entities(spark, root))


def priced_products(spark: SparkSession, root: str) -> DataFrame:
    return catalog.priced_products(_entities(spark, root))


def dedupe_products(spark: SparkSession, root: str) -> DataFrame:
    return catalog.dedupe_products(catalog.priced_entities(_entities(spark, root)))


def assign_upc(spark: SparkSession, root: str) -> DataFrame:
    deduped = catalog.dedupe_products(catalog.priced_entities(_entities(spark, root)))
    return catalog.assign_upc(deduped).select("product_id", "position", "upc")


def seed_table(ws: Workspace, name: str, source: DataFrame) -> DataFrame:
    """Write ``source`` as table ``name`` only if the table is absent or empty."""
    if ws.is_empty(name):
        return ws.write(name, source)
    return ws.read(name)


def ingest_catalog(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the catalog from the captures and load it into an empty catalog table.

    ``target`` is the folder of the catalog table; a fresh folder under the
    shared checkpoint location by default.
    """
    ws = Workspace(spark, target or new_run_folder(spark, "catalog"))
    built = catalog.ingest_catalog(Inputs(spark, root).table("captures"))
    return seed_table(ws, "products", built)


def seed_products(spark: SparkSession, root: str) -> DataFrame:
    """Seed a catalog table that already holds the stored products: it is kept."""
    inputs = Inputs(spark, root)
    ws = Workspace(spark, new_run_folder(spark, "catalog-seed"))
    ws.write("products", inputs.products.select(*catalog.PRODUCT_COLUMNS))
    built = catalog.ingest_catalog(inputs.table("captures"))
    return seed_table(ws, "products", built)


def refresh_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the captured products into the stored catalog as a new snapshot.

    The stored catalog is snapshot 0 and the refreshed one snapshot 1; both
    stay readable.
    """
    inputs = Inputs(spark, root)
    ws = Workspace(spark, new_run_folder(spark, "catalog-refresh"))
    ws.write("products", inputs.products.select(*catalog.PRODUCT_COLUMNS))
    built = catalog.build_catalog(inputs.table("captures")).drop("upc")
    refreshed = catalog.refresh_catalog(ws.read("products"), built)
    return ws.write("products", refreshed)


def distinct_categories(spark: SparkSession, root: str) -> DataFrame:
    return catalog.distinct_categories(Inputs(spark, root).products)


def list_products(spark: SparkSession, root: str, n: int = 0) -> DataFrame:
    return catalog.list_products(Inputs(spark, root).products, n)


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    return directory.read_pages(Inputs(spark, root).table("store_pages"))


def extract_cities(spark: SparkSession, root: str,
                   url_template: str = directory.CITY_URL_TEMPLATE) -> DataFrame:
    return directory.extract_cities(Inputs(spark, root).table("store_pages"), url_template)


def extract_stores(spark: SparkSession, root: str) -> DataFrame:
    return directory.extract_stores(Inputs(spark, root).table("store_pages"))


def _new_stores(inputs: Inputs) -> DataFrame:
    pages = inputs.table("store_pages")
    return directory.register_stores(directory.extract_stores(pages),
                                     directory.extract_cities(pages), inputs.table("stores"))


def register_stores(spark: SparkSession, root: str) -> DataFrame:
    return _new_stores(Inputs(spark, root))


def store_directory(inputs: Inputs) -> DataFrame:
    return directory.ingest_store_directory(inputs.table("stores"), _new_stores(inputs))


def ingest_store_directory(spark: SparkSession, root: str) -> DataFrame:
    """Register new cities' stores and write the directory, flat and nested by city."""
    inputs = Inputs(spark, root)
    ws = Workspace(spark, new_run_folder(spark, "directory"))
    stores = ws.write("stores", store_directory(inputs))
    ws.write("stores_by_city", directory.group_stores_by_city(stores))
    return stores


def group_stores_by_city(spark: SparkSession, root: str) -> DataFrame:
    return directory.group_stores_by_city(Inputs(spark, root).table("stores"))


def stores_in_city(spark: SparkSession, root: str, city: str | None = None) -> DataFrame:
    return directory.stores_in_city(Inputs(spark, root).table("stores"), city)

