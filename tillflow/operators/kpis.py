"""Sales velocity and the three sales indicators.

* velocity: units sold per product (``upc``), optionally per day and store;
* top customer: the client with the largest single basket (a max, not a sum);
* best seller: the ``(upc, description, price)`` group with most units, so a
  product sold at two prices forms two groups;
* top revenue: over the best-seller groups, the largest price times units.

Aggregates run with map-side partial aggregation, so hot products and hot
stores are combined before the shuffle.  Top-k uses ``orderBy().limit(k)``,
which Spark plans as a per-partition top-k followed by a merge of k rows each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.baskets import business_date
from tillflow.schemas import REVENUE


def sold_lines(transactions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Basket lines that name a product (empty baskets add nothing)."""
    header = [c for c in ("txn_id", "retail_id", "client_id", "date", "arrival")
              if c in transactions.columns]
    header += [k for k in keys if k not in header]
    lines = transactions.select(*header, F.explode("shopping_list").alias("line"))
    return lines.select(*header, "line.upc", "line.description", "line.price",
                        "line.quantity").where(F.col("upc").isNotNull())


def sales_velocity(transactions: DataFrame) -> DataFrame:
    """Units sold per upc over all given baskets."""
    lines = transactions.select(F.explode("shopping_list").alias("line")).select("line.upc", "line.quantity")
    return (lines.where(F.col("upc").isNotNull()).groupBy("upc")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("velocity")))


def daily_store_velocity(transactions: DataFrame) -> DataFrame:
    """Units sold per business day, store and upc."""
    lines = sold_lines(transactions).withColumn("business_date", business_date())
    return (lines.groupBy("business_date", "retail_id", "upc")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("velocity")))


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    top = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_customer(transactions: DataFrame, k: int = 1) -> DataFrame:
    """The k clients with the largest single basket total."""
    per_client = (transactions.where(F.col("client_id").isNotNull() & F.col("total_cost").isNotNull())
                  .groupBy("client_id").agg(F.max("total_cost").alias("max_total")))
    order = [F.col("max_total").desc(), F.col("client_id").asc()]
    return _ranked(per_client, order, k).select("rank", "client_id", "max_total")


def product_groups(transactions: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Units per ``(upc, description, price)`` group, optionally per extra keys."""
    return (sold_lines(transactions, keys).groupBy(*keys, "upc", "description", "price")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units")))


def best_order() -> list:
    """Most units first; ties by upc, then description and price, nulls first."""
    return [F.col("units").desc(), F.col("upc").asc(), F.col("description").asc_nulls_first(),
            F.col("price").asc_nulls_first()]


def best_selling_product(transactions: DataFrame, k: int = 1) -> DataFrame:
    """The k product groups with most units sold."""
    groups = product_groups(transactions)
    return _ranked(groups, best_order(), k).select("rank", "upc", "description", "price", "units")


def _with_revenue(groups: DataFrame) -> DataFrame:
    return groups.where(F.col("price").isNotNull()).withColumn(
        "revenue", F.round(F.col("price") * F.col("units"), 2).cast(REVENUE))


def revenue_order() -> list:
    """Highest revenue first; ties by upc, then description and price."""
    return [F.col("revenue").desc(), F.col("upc").asc(),
            F.col("description").asc_nulls_first(), F.col("price").asc_nulls_first()]


def top_revenue_product(transactions: DataFrame, k: int = 1) -> DataFrame:
    """The k product groups with the highest revenue, price times units."""
    groups = _with_revenue(product_groups(transactions))
    return _ranked(groups, revenue_order(), k).select("rank", "upc", "description", "price", "revenue")


KPI_COLUMNS = ["top_client_id", "top_client_total", "best_seller_upc", "best_seller_units",
               "top_revenue_upc", "top_revenue"]


def kpis_by(transactions: DataFrame, keys: list[str]) -> DataFrame:
    """The three k = 1 indicators per group of ``keys`` (a store, a day).

    One pass over the baskets: a generator emits, per basket, one client row
    and one row per line; one aggregate gives each client's largest basket
    and each product group's units; a second aggregate picks the winners
    with ``min_by`` over sort keys (rows of the other kind have a null key and
    are skipped).  Both aggregates combine map-side, so no group's rows are
    gathered into one list.
    """
    entry = "struct<kind:string,client_id:string,total_cost:decimal(12,2),upc:string," \
            "description:string,price:decimal(12,2),quantity:bigint>"
    client_row = F.struct(F.lit("c").alias("kind"), F.col("client_id"), F.col("total_cost"),
                          *[F.lit(None).alias(c) for c in ("upc", "description", "price",
                                                             "quantity")]).cast(entry)
    line_rows = F.transform("shopping_list", lambda x: F.struct(
        F.lit("p").alias("kind"), F.lit(None).alias("client_id"), F.lit(None).alias("total_cost"),
        x["upc"].alias("upc"), x["description"].alias("description"), x["price"].alias("price"),
        x["quantity"].alias("quantity")).cast(entry))
    rows = transactions.select(*keys, F.explode(F.concat(F.array(client_row),
                                                         F.coalesce(line_rows, F.array().cast(
                                                             f"array<{entry}>")))).alias("e"))
    rows = rows.select(*keys, "e.*")
    per_group = rows.groupBy(*keys, "kind", "client_id", "upc", "description", "price").agg(
        F.max("total_cost").alias("max_total"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    is_client = (F.col("kind") == "c") & F.col("client_id").isNotNull() & F.col("max_total").isNotNull()
    is_group = (F.col("kind") == "p") & F.col("upc").isNotNull()
    revenue = F.round(F.col("price") * F.col("units"), 2).cast(REVENUE)
    null_first = lambda c: F.struct(F.col(c).isNotNull().alias("present"), F.col(c).alias("v"))
    winners = per_group.groupBy(*keys).agg(
        F.min_by(F.struct("client_id", "max_total"),
                 F.when(is_client, F.struct((-F.col("max_total")).alias("neg"), F.col("client_id"))))
        .alias("c"),
        F.min_by(F.struct("upc", "units"),
                 F.when(is_group, F.struct((-F.col("units")).alias("neg"), F.col("upc"),
                                           null_first("description").alias("d"),
                                           null_first("price").alias("p")))).alias("b"),
        F.min_by(F.struct(F.col("upc"), revenue.alias("revenue")),
                 F.when(is_group & F.col("price").isNotNull(),
                        F.struct((-revenue).alias("neg"), F.col("upc"),
                                 null_first("description").alias("d"), F.col("price")))).alias("r"))
    return winners.select(
        *keys,
        F.col("c.client_id").alias("top_client_id"), F.col("c.max_total").alias("top_client_total"),
        F.col("b.upc").alias("best_seller_upc"), F.col("b.units").alias("best_seller_units"),
        F.col("r.upc").alias("top_revenue_upc"), F.col("r.revenue").alias("top_revenue"))


def store_kpis(transactions: DataFrame) -> DataFrame:
    """The three indicators per store."""
    return kpis_by(transactions, ["retail_id"])


def kpi_record(transactions: DataFrame) -> DataFrame:
    """One row with the three chain-wide indicators (nulls when none)."""
    one = transactions.withColumn("_all", F.lit(1))
    spark = transactions.sparkSession
    anchor = spark.range(1).select(F.lit(1).alias("_all"))
    kpis = kpis_by(one, ["_all"])
    return anchor.join(kpis, "_all", "left").drop("_all")
