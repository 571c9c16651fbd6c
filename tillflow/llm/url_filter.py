"""Filter of web addresses: rules for hosts and paths, and character models where no rule fits.

The addresses that rules allow or block train two character models, one of
accepted and one of rejected addresses.  A character's probability depends on
up to four characters before it: each longer context refines the estimate of
the shorter one, the more so the more often it was seen.  The difference of the
two log-likelihoods, divided by the length, is the score.  The models see the whole
address, so pages that differ only in the query are told apart.  The threshold is the
score that best separates addresses set aside from training.

Everything runs as DataFrame expressions.  Strings are hashed to a fixed number
of slots, which bounds the models' size.

Defined cases: a null address, or one without ``://``, has an empty host and path
and no rule; a null address scores like an empty one; without both allowed and blocked addresses
to learn from, every score is 0 and addresses without a rule are allowed; rows may
repeat; columns other than id and url are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.storage import written

#: Characters of context.
ORDERS = 4
#: Slots for strings of characters: the most rows of the model, which every task gets.
SLOTS = 1 << 17
#: Observations that a shorter context counts for.
TRUST = 4.0
#: One address in so many is set aside to set the threshold.
CALIBRATION_SHARE = 5
#: Scores are told apart in steps of this size to set the threshold.
SCORE_STEP = 0.01

Rule = tuple[str, str, bool]
"""Host with subdomains, start of the path, and whether it allows."""

RULES: list[Rule] = [
    ("org", "/", True), ("example.org", "/es/", False), ("example.org", "/en/1", False),
    ("com", "/fr/", True), ("com", "/de/", False),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host, and path without query and fragment; empty where there is no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and whether it allows; else null."""
    found = F.lit(None).cast("struct<rule: string, allows: boolean>")
    for domain, start, allows in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(allows).alias("allows"))) \
            .otherwise(found)
    return found


def _places(addresses: DataFrame, *columns: str) -> DataFrame:
    """A row for each character and the end of each address: the place, and the padded address."""
    padded = F.concat(F.lit("^" * ORDERS), "address", F.lit("$"))
    return addresses.select(*columns, padded.alias("padded"),
                            F.explode(F.sequence(F.lit(1), F.length("address") + 1)).alias("place"))


def _ending(length: int, before: int = 0) -> Column:
    """Slot of the string of ``length`` characters that ends at the place, or so many characters before it."""
    text = F.substring("padded", F.col("place") + (ORDERS + 1 - length - before), F.lit(length))
    return F.pmod(F.xxhash64(text, F.lit(length)), F.lit(SLOTS)).cast("int")


def train(addresses: DataFrame) -> DataFrame:
    """How often strings of each ``slot`` occur in accepted and in rejected addresses: SLOTS rows at most.

    ``addresses``: address, allows, n (how often it was seen).
    """
    slots = F.array(*(_ending(length) for length in range(1, ORDERS + 2)))
    seen = lambda allows: F.sum(F.when(F.col("allows") == allows, F.col("n")).otherwise(0))
    return written(_places(addresses, "allows", "n").select("allows", "n", F.explode(slots).alias("slot"))
                   .groupBy("slot").agg(seen(True).alias("accepted"), seen(False).alias("rejected")), "address-model")


def score(addresses: DataFrame, model: DataFrame) -> DataFrame:
    """Difference of the log-likelihoods for each character, for distinct ``address`` values."""
    # Each character was counted once for every length of string.
    totals = model.agg(F.sum("accepted") / (ORDERS + 1), F.sum("rejected") / (ORDERS + 1)).first()
    places = _places(addresses, "address")
    strings = {f"with_{n}": _ending(n) for n in range(1, ORDERS + 2)} \
        | {f"context_{n}": _ending(n, before=1) for n in range(1, ORDERS + 1)}
    places = places.select("address", *(slot.alias(name) for name, slot in strings.items()))
    for name in strings:
        places = places.join(F.broadcast(model.select(F.col("slot").alias(name), F.col("accepted").alias(f"{name}_accepted"),
                                                      F.col("rejected").alias(f"{name}_rejected"))), name, "left")

    def chance(side: str, total: float) -> Column:
        """From no context to the longest: its own counts, and the estimate so far."""
        seen = lambda name: F.coalesce(f"{name}_{side}", F.lit(0))
        found = (seen("with_1") + TRUST / 64) / (total + TRUST)
        for n in range(1, ORDERS + 1):
            found = (seen(f"with_{n + 1}") + TRUST * found) \
                / (F.greatest(seen(f"context_{n}"), seen(f"with_{n + 1}")) + TRUST)
        return F.log(found)

    return places.groupBy("address").agg(
        F.avg(chance("accepted", totals[0]) - chance("rejected", totals[1])).alias("score"))


def _threshold(scored: DataFrame) -> float:
    """The score that best separates allowed from blocked addresses: a balance over steps of scores."""
    steps = scored.groupBy(F.floor(F.col("score") / SCORE_STEP).alias("step")).agg(
        F.sum(F.when(F.col("allows"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(~F.col("allows"), F.col("n")).otherwise(0)).alias("bad"))
    good, bad = steps.agg(F.sum("good"), F.sum("bad")).first()
    if not good or not bad:
        return 0.0
    below = Window.orderBy("step")
    best = steps.select("step", (F.sum("bad").over(below) / F.lit(bad)
                                 - F.sum("good").over(below) / F.lit(good)).alias("gain")) \
        .orderBy(F.desc("gain"), "step").first()
    return (best["step"] + 1) * SCORE_STEP


def judge(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
          rules: list[Rule] | None = None) -> DataFrame:
    """Each page's ``host``, ``path``, ``rule``, ``verdict`` and, where no rule fits, ``score``."""
    host, path = host_and_path(F.col(url_column))
    parts = pages.select(F.col(id_column), F.coalesce(F.col(url_column), F.lit("")).alias("address"),
                         host.alias("host"), path.alias("path"))
    parts = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), RULES if rules is None else rules))
    # Repeats of an address are counted, not scored again.
    distinct = written(parts.groupBy("address").agg(F.count("*").alias("n"), F.first("found.allows").alias("allows")),
                       "addresses")
    aside = F.pmod(F.xxhash64("address"), F.lit(CALIBRATION_SHARE)) == 0
    ruled = distinct.where("allows is not null")
    both = ruled.where(~aside).agg(F.count_distinct("allows")).first()[0] == 2
    if not both:
        return parts.select(id_column, "host", "path", F.col("found.rule").alias("rule"), F.lit(0.0).alias("score"),
                            F.when(F.coalesce("found.allows", F.lit(True)), "allow").otherwise("block").alias("verdict"))
    model = train(ruled.where(~aside).select("address", "allows", "n"))
    scored = written(score(distinct.where(aside | F.col("allows").isNull()).select("address"), model),
                     "address-scores")
    threshold = _threshold(ruled.where(aside).join(scored, "address"))
    unruled = distinct.where("allows is null").join(scored, "address").select("address", "score")
    allows = F.coalesce("found.allows", F.col("score") >= threshold)
    return parts.join(unruled, "address", "left").select(
        id_column, "host", "path", F.col("found.rule").alias("rule"), "score",
        F.when(allows, "allow").otherwise("block").alias("verdict"))
