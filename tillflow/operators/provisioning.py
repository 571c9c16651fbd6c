"""Opening stock for stores and the warehouse.

Each store carries ``n`` products of the catalog with an opening quantity
drawn from its category's band (both ends included).  Draws are repeatable:
they come from a seeded hash of the store and item, not from a random
generator, so a rerun after a lost executor draws the same numbers.

The assortment is chosen without pairing every store with every product:
each store gets ``m`` catalog positions from an affine permutation of
``0..N-1`` (stride coprime with ``N``, offset from the store's hash), which
yields ``m`` distinct products; the positions are then equi-joined to the
catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.columns import upc_position
from tillflow.operators.ranking import with_global_rank

# Primes above 2**31, used as permutation strides: each is coprime with any
# catalog size it does not divide.
STRIDE_PRIMES = [2147483659, 2147483693, 2147483713, 2147483743, 2147483777, 2147483783,
                 2147483813, 2147483857, 2147483867, 2147483869, 2147483887, 2147483893]


def attach_category_bands(products: DataFrame, bands: DataFrame) -> DataFrame:
    """Each product with its category's quantity band; a missing band fails the job.

    The band table has one row per category; the optimizer broadcasts it when
    its size is under the broadcast threshold and shuffles otherwise.
    """
    joined = products.join(bands.select("category", "min_qty", "max_qty"), "category", "left")
    missing = F.raise_error(F.concat(F.lit("no quantity band for category "),
                                     F.coalesce(F.col("category"), F.lit("<null>"))))
    # In a filter, which no later choice of columns can leave out.
    checked = F.when(F.col("min_qty").isNull() | F.col("max_qty").isNull(), missing.cast("boolean"))
    return joined.where(F.coalesce(checked, F.lit(True))).select(*products.columns, "min_qty", "max_qty")


def catalog_positions(products: DataFrame) -> DataFrame:
    """Products with a dense 0-based position by barcode position, then id."""
    return with_global_rank(products, [upc_position(F.col("upc")), F.col("product_id")],
                            "catalog_pos")


def select_assortment(stores: DataFrame, products: DataFrame, n: int = 10,
                      random: bool = True, seed: int = 0) -> DataFrame:
    """``min(n, N)`` distinct products per store (all of them for ``n <= 0``)."""
    positioned = catalog_positions(products)
    size = positioned.count()
    if size == 0:
        return stores.select("retail_id").limit(0).withColumn("upc", F.lit(None).cast("string"))
    m = size if n <= 0 or n > size else n
    picks = stores.select("retail_id").distinct().withColumn(
        "j", F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
    if random:
        strides = [p % size for p in STRIDE_PRIMES if p % size != 0 or size == 1] or [1]
        h = F.xxhash64(F.lit(seed), F.col("retail_id"))
        stride = F.element_at(F.array(*[F.lit(s) for s in strides]),
                              (F.pmod(h, F.lit(len(strides))) + 1).cast("int"))
        offset = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("retail_id")), F.lit(size))
        pos = F.pmod(stride.cast("bigint") * F.col("j") + offset, F.lit(size))
    else:
        pos = F.col("j").cast("bigint")
    chosen = picks.select("retail_id", pos.alias("catalog_pos"))
    return chosen.join(positioned.select("catalog_pos", "upc"), "catalog_pos").select(
        "retail_id", "upc")


def opening_quantity(items: DataFrame, scale_factor: int = 1, seed: int = 0,
                     keys: tuple[str, ...] = ("retail_id", "upc")) -> DataFrame:
    """``quantity``: an integer of the item's band times ``scale_factor``."""
    width = F.col("max_qty") - F.col("min_qty") + 1
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    q = F.col("min_qty") + F.pmod(h, width)
    return items.withColumn("quantity", (q * F.lit(scale_factor)).cast("bigint"))


def opening_stock(assortment: DataFrame, products: DataFrame, bands: DataFrame,
                  scale_factor: int = 1, seed: int = 0) -> DataFrame:
    banded = attach_category_bands(products.select("upc", "category"), bands)
    items = assortment.join(banded.select("upc", "min_qty", "max_qty"), "upc")
    return opening_quantity(items, scale_factor, seed).select("retail_id", "upc", "quantity")


def reorder_policy(df: DataFrame, quantity: str = "reorder_quantity", ratio: float = 0.5,
                   lead_time: int = 1) -> DataFrame:
    """Stock and policy reset from a quantity q: stock = reorder = q, rop = q * ratio."""
    q = F.col(quantity).cast("bigint")
    policy = {
        "stock_level": q, "reorder_quantity": q,
        "rop": (q * F.lit(ratio)).cast("double"),
        "in_restock": F.lit(False), "lead_time": F.lit(lead_time).cast("int"),
    }
    return df.withColumns(policy)


PRODUCT_FIELDS = ["upc", "description", "category", "price", "qty", "price_per_kg"]
POLICY_FIELDS = ["stock_level", "reorder_quantity", "rop", "in_restock", "lead_time"]


def store_stock_rows(quantities: DataFrame, products: DataFrame) -> DataFrame:
    """Stock rows: product columns copied, policy from the drawn quantity."""
    joined = quantities.join(products.select(*PRODUCT_FIELDS), "upc")
    return reorder_policy(joined, "quantity").select("retail_id", *PRODUCT_FIELDS, *POLICY_FIELDS)


def provision_store_stock(stores: DataFrame, stock: DataFrame, products: DataFrame,
                          bands: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Opening inventory for every store that has no stock row yet."""
    unstocked = stores.join(stock.select("retail_id").distinct(), "retail_id", "left_anti")
    assortment = select_assortment(unstocked, products, n=n, random=True, seed=seed)
    quantities = opening_stock(assortment, products, bands, 1, seed)
    return store_stock_rows(quantities, products)


def provision_warehouse_stock(products: DataFrame, bands: DataFrame, scale_factor: int = 100,
                              seed: int = 0) -> DataFrame:
    """The whole catalog at ``scale_factor`` times store quantities."""
    banded = attach_category_bands(products.select(*PRODUCT_FIELDS), bands)
    drawn = opening_quantity(banded, scale_factor, seed, keys=("upc",))
    return reorder_policy(drawn, "quantity").select(*PRODUCT_FIELDS, *POLICY_FIELDS)


def nest_inventories(stock: DataFrame) -> DataFrame:
    """One row per store holding its items, ordered by upc."""
    item = F.struct(*PRODUCT_FIELDS, *POLICY_FIELDS)
    return stock.groupBy("retail_id").agg(F.array_sort(F.collect_list(item)).alias("inventory"))


def flatten_inventories(nested: DataFrame) -> DataFrame:
    return nested.select("retail_id", F.inline("inventory")).select(
        "retail_id", *PRODUCT_FIELDS, *POLICY_FIELDS)


def update_nested_items(nested: DataFrame, match, **changes) -> DataFrame:
    """Change the embedded items that pass ``match`` in every store's inventory.

    ``match`` maps an item (a struct column) to a boolean column; ``changes``
    maps field names to new values: a constant, a column, or a function of the
    item (``lambda item: item["stock_level"] + 1`` increments).  Items that do
    not match stay as they are.
    """
    def change(item):
        updated = item
        for field, value in changes.items():
            if callable(value):
                value = value(item)
            updated = updated.withField(field, value if isinstance(value, F.Column)
                                        else F.lit(value))
        return F.when(F.coalesce(match(item), F.lit(False)), updated).otherwise(item)

    return nested.withColumn("inventory", F.transform("inventory", change))


def find_nested_item(nested: DataFrame, retail_id: str, upc: str) -> DataFrame:
    """The embedded item ``upc`` of store ``retail_id``, from the nested form."""
    found = F.get(F.filter("inventory", lambda item: item["upc"] == F.lit(upc)), 0)
    return (nested.where((F.col("retail_id") == F.lit(retail_id))
                         & F.exists("inventory", lambda item: item["upc"] == F.lit(upc)))
            .select("retail_id", found.alias("item")).select("retail_id", "item.*"))
