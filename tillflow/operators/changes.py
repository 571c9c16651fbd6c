"""Row changes from a table of changes: set, increment or compute any column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SET, INCREMENT, COMPUTE = "set", "increment", "compute"

#: Computes a column from the row, as it is by then, and the change's value as text.
Computation = Callable[[Column, Column], Column]


def apply_changes(table: DataFrame, keys: list[str], changes: DataFrame,
                  computations: dict[str, Computation] | None = None) -> DataFrame:
    """The table after all changes to its rows, one after the other.

    ``changes`` has the key columns and

    * ``place``: changes to one row apply in this order, each seeing what the earlier ones left,
    * ``column``: what changes; never a key,
    * ``action``: ``set`` to the value, ``increment`` by it, or ``compute``,
    * ``value``: as text, null allowed,
    * ``computation``: for ``compute``, the name of one of the ``computations``.

    A change applies to every row with its key.  Keys that the table lacks change
    nothing.  The changes of one key are held together while its rows change.
    """
    computations = computations or {}
    fields = [f for f in table.schema.fields if f.name not in keys]
    unknown = changes.where(~F.col("column").isin([f.name for f in fields]) | ~F.col("action").isin(SET, INCREMENT, COMPUTE)
                            | (F.col("action") == COMPUTE) & ~F.coalesce(F.col("computation").isin([*computations]), F.lit(False)))
    if bad := unknown.select("column", "action", "computation").first():
        raise ValueError(f"no such change: {bad.action} {bad.column} {bad.computation or ''}")

    def changed(row: Column, change: Column) -> Column:
        def new(name: str, kind: str) -> Column:
            value = F.when(change["action"] == SET, change["value"].cast(kind))
            if kind not in ("string", "boolean", "date", "binary") and not kind.startswith(("timestamp", "array", "map", "struct")):
                value = value.when(change["action"] == INCREMENT, (row[name] + change["value"].cast(kind)).cast(kind))
            for label, compute in computations.items():
                value = value.when(change["computation"] == label, compute(row, change["value"]).cast(kind))
            return F.when(change["column"] == name, value).otherwise(row[name]).alias(name)

        return F.struct(*(new(f.name, f.dataType.simpleString()) for f in fields))

    per_key = changes.groupBy(*keys).agg(F.array_sort(F.collect_list(
        F.struct("place", "column", "action", "value", "computation"))).alias("_changes"))
    row = F.struct(*(F.col(f.name) for f in fields))
    after = F.when(F.col("_changes").isNull(), row).otherwise(F.aggregate("_changes", row, changed))
    return table.join(per_key, keys, "left").select(*keys, after.alias("_row")).select(
        *(F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in table.columns))
