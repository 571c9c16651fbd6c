"""Column expressions shared by the operators.

All are compositions of Spark built-ins, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space: blanks, tabs, newlines, carriage returns,
# form feeds and vertical tabs.  ``trim`` alone removes only blanks.
_EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def strip_space(col: Column) -> Column:
    return F.regexp_replace(col, _EDGE_SPACE, "")


# Unit price labels read "Euro <digits>,<digits> / <unit>"; anything may follow.
UNIT_PRICE_LABEL = r"^Euro (\d+),(\d+) / ([a-z]+)"
# Units priced per gram or millilitre are scaled to a kilogram or litre, per
# hectogram to a kilogram; pieces have no price per kilogram.
UNIT_SCALE = {"g": 1000, "ml": 1000, "hg": 10}
UNIT_WITHOUT_WEIGHT = "pz"


def price_per_kg(label: Column) -> Column:
    """Price per kilogram or litre parsed from a shop label, as decimal(18,4)."""
    matched = label.rlike(UNIT_PRICE_LABEL)
    whole = F.regexp_extract(label, UNIT_PRICE_LABEL, 1)
    frac = F.regexp_extract(label, UNIT_PRICE_LABEL, 2)
    unit = F.regexp_extract(label, UNIT_PRICE_LABEL, 3)
    number = F.concat(whole, F.lit("."), frac).try_cast("decimal(30,10)")
    factor = F.lit(1)
    for name, scale in UNIT_SCALE.items():
        factor = F.when(unit == name, F.lit(scale)).otherwise(factor)
    scaled = (number * factor).try_cast("decimal(18,4)")
    return (F.when(label.isNull() | ~matched, F.lit(None))
            .when(unit == UNIT_WITHOUT_WEIGHT, F.lit(None))
            .otherwise(scaled)).cast("decimal(18,4)")


def stable_digits(*keys: Column, seed: int = 0, width: int = 12) -> Column:
    """``width`` decimal digits that repeat for equal keys and seed."""
    modulus = 10 ** width
    h = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(modulus))
    return F.lpad(h.cast("string"), width, "0")


def stable_uuid(*keys: Column, namespace: str) -> Column:
    """A UUID-shaped id from the md5 of the keys; equal input, equal id, and a null is a key of its own."""
    digest = F.md5(F.concat_ws("\u0001", F.lit(namespace), *[F.coalesce(k.cast("string"), F.lit("\u0002")) for k in keys]))
    return F.concat_ws(
        "-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
        F.substring(digest, 17, 4), F.substring(digest, 21, 12))


def upc_position(upc: Column) -> Column:
    """The catalog position written before the '-' of a barcode."""
    return F.substring_index(upc, "-", 1).try_cast("bigint")


def make_upc(position: Column, product_id: Column, seed: int = 0) -> Column:
    """Barcode ``<position>-<12 repeatable digits>``."""
    return F.concat(position.cast("string"), F.lit("-"), stable_digits(product_id, seed=seed))


def money_round(col: Column, dtype: str = "decimal(12,2)") -> Column:
    """Round half up to cents and fix the decimal type."""
    return F.round(col, 2).try_cast(dtype)
