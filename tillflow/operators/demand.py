"""Forecasts of each store item's demand on the next day.

The forecast is a weighted mean of the item's demand over all days so far, days
without demand included, in which a day counts less the longer ago it is.  How fast
weights fall is chosen anew for every forecast: the rate whose forecasts of the
latest known day had the smallest error.  At rate 1 all days count alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.stock_bounds import STOCK_KEY

RATES = (1.0, 0.95, 0.85, 0.7)


def daily_demand(transactions: DataFrame) -> DataFrame:
    """Units of each item asked for in each store, by UTC day of arrival."""
    lines = transactions.select("retail_id", F.to_date("arrival").alias("day"), F.explode("shopping_list").alias("line"))
    return lines.where("line.quantity >= 1").groupBy("retail_id", F.col("line.upc").alias("upc"), "day") \
        .agg(F.sum("line.quantity").alias("units"))


def _expected(day: dt.date, first: dt.date, rate: float) -> Column:
    """Weighted mean of the demand before ``day``, from grouped rows of `daily_demand`; 0 if there is no earlier day."""
    days = (day - first).days
    if days <= 0:
        return F.lit(0.0)
    age = F.datediff(F.lit(day), "day") - 1
    total = F.sum(F.when(F.col("day") < F.lit(day), F.col("units") * F.pow(F.lit(rate), age)))
    return F.coalesce(total / sum(rate ** i for i in range(days)), F.lit(0.0))


def forecast(demand: DataFrame, items: DataFrame, day: dt.date, first: dt.date) -> DataFrame:
    """``forecast`` for ``day`` from the demand of the days from ``first`` on, next to the ``actual`` demand of that day."""
    eve = day - dt.timedelta(days=1)
    units_on = lambda d: F.coalesce(F.sum(F.when(F.col("day") == F.lit(d), F.col("units"))), F.lit(0))
    known = demand.where(F.col("day") < F.lit(day)).groupBy(*STOCK_KEY)
    errors = items.select(*STOCK_KEY).join(known.agg(units_on(eve).alias("actual"), *(
        _expected(eve, first, rate).alias(f"rate_{i}") for i, rate in enumerate(RATES))), STOCK_KEY)
    sums = errors.agg(*(F.sum(F.abs(F.col(f"rate_{i}") - F.col("actual"))) for i in range(len(RATES)))).first()
    rate = min(zip((s or 0.0 for s in sums), range(len(RATES))))[1]  # of equal ones the first, a plain mean
    found = demand.groupBy(*STOCK_KEY).agg(_expected(day, first, RATES[rate]).alias("forecast"), units_on(day).alias("actual"))
    return items.select(*STOCK_KEY).distinct().join(found, STOCK_KEY, "left").select(
        *STOCK_KEY, F.lit(day).alias("day"), F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual"))
