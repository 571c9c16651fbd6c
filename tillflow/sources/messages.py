"""The till message log: topics, decoding, quarantine and publishing.

The log has the columns a Kafka source delivers (``topic, partition, offset,
key, value, timestamp``).  Topic families:

* ``<city>.<retail_id>``             baskets sent by a store's tills
* ``<city>.<retail_id>.validtxns``   baskets the store accepted
* ``<retail_id>.requestorder``       reorder requests from a store
* ``<retail_id>.receiveorder``       deliveries from the warehouse

Every decoder here is a column expression over the log, so the same code runs
on a batch read of a table and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow import schemas

POSITION = ["topic", "partition", "offset"]

# Reading and writing JSON keeps microseconds, which the default format drops.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def value_text(value: Column) -> Column:
    """The message bytes as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def topic_parts(topic: Column) -> Column:
    return F.split(topic, r"\.")


def route_columns(topic: Column) -> dict[str, Column]:
    """Kind, city and store read from a topic name, and the reply topics."""
    parts = topic_parts(topic)
    n = F.size(parts)
    first, second, third = parts.getItem(0), parts.getItem(1), parts.getItem(2)
    is_order = (n == 2) & second.isin("receiveorder", "requestorder")
    is_valid = (n == 3) & (third == "validtxns")
    kind = (F.when(is_order & (second == "receiveorder"), F.lit("receipt"))
            .when(is_order, F.lit("request"))
            .when(is_valid, F.lit("valid"))
            .when(n == 2, F.lit("basket"))
            .otherwise(F.lit("other")))
    city = F.when(is_valid | ((n == 2) & ~is_order), first)
    retail_id = (F.when(is_order, first)
                 .when(is_valid | (n == 2), second))
    return {"kind": kind, "city": city, "retail_id": retail_id}


def route_messages(messages: DataFrame) -> DataFrame:
    """One row per log position with its kind, store and reply topics."""
    routed = messages.select(*POSITION).dropDuplicates(POSITION)
    cols = route_columns(F.col("topic"))
    routed = routed.select(*POSITION, *(c.alias(k) for k, c in cols.items()))
    has_store = F.col("retail_id").isNotNull()
    return routed.select(
        *POSITION, "kind", "city", "retail_id",
        F.when(has_store & F.col("city").isNotNull(),
               F.concat_ws(".", "city", "retail_id", F.lit("validtxns"))).alias("valid_topic"),
        F.when(has_store, F.concat(F.col("retail_id"), F.lit(".requestorder"))).alias("request_topic"),
        F.when(has_store, F.concat(F.col("retail_id"), F.lit(".receiveorder"))).alias("receive_topic"),
    )


def is_basket_topic(topic: Column) -> Column:
    parts = topic_parts(topic)
    return (F.size(parts) == 2) & ~parts.getItem(1).isin("receiveorder", "requestorder")


def is_valid_topic(topic: Column) -> Column:
    parts = topic_parts(topic)
    return (F.size(parts) == 3) & (parts.getItem(2) == "validtxns")


def choose_topics(messages: DataFrame, topics: str | list[str] | None = None,
                  pattern: str | None = None) -> DataFrame:
    """The messages of one topic, of a list of topics, or of all topics whose whole name matches a pattern."""
    if (topics is None) == (pattern is None):
        raise ValueError("give either topics or a pattern")
    if pattern is not None:
        return messages.where(F.col("topic").rlike(rf"\A(?:{pattern})\z"))
    return messages.where(F.col("topic").isin([topics] if isinstance(topics, str) else list(topics)))


def json_field(name: str, dtype: str = "variant") -> Column:
    """A field of the message's object; null if it is absent or no such type."""
    return F.try_variant_get("doc", f"$[0].{name}", dtype)


def _has_type(name: str, dtype: str) -> Column:
    """Whether the message gives the field with this JSON type."""
    return F.coalesce(F.schema_of_variant(json_field(name)) == dtype, F.lit(False))


def is_json_object() -> Column:
    """Whether the value is one JSON object and nothing else.

    ``doc`` is the text parsed between brackets, so text behind an object makes
    it malformed or gives it a second element.
    """
    single = F.size(F.try_variant_get("doc", "$", "array<variant>")) == 1
    return F.coalesce(single & F.try_variant_get("doc", "$[0]", "map<string,variant>").isNotNull(), F.lit(False))


def parse_once(df: DataFrame, keep: list[str], text: Column, schema) -> DataFrame:
    """Add ``raw`` (the text), ``v`` (the decoded struct) and ``doc`` (the value with its own types).

    The parse sits inside a generator, so a later filter on the decoded
    fields cannot be pushed beneath it and re-evaluate the parse.
    """
    parsed = F.struct(text.alias("raw"), F.from_json(text, schema, JSON_OPTIONS).alias("v"),
                      F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).alias("doc"))
    return df.select(*keep, F.inline(F.array(parsed)))


def json_objects(name: str, element: T.StructType) -> Column:
    """The elements of an array field one by one, for lists that do not decode as a whole.

    An element that is no object, or a field of another type, gives nulls.
    """
    return F.transform(json_field(name, "array<variant>"), lambda item: F.struct(*(
        F.try_variant_get(item, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in element.fields)))


def parse_date(text: Column) -> Column:
    """Zone-less ISO text as a timestamp; null without a full date."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(text))


def decode_baskets(messages: DataFrame, dedupe_positions: bool = True) -> DataFrame:
    """Decode basket-topic values; ``reason`` is null for accepted ones.

    With ``dedupe_positions`` a row read twice counts once (one row per log
    position).  The result has the decoded fields and a reason: ``corrupt``
    (not a JSON object) or ``incomplete`` (no non-empty string ``txn_id`` or
    no ``shopping_list`` array).
    """
    cols = route_columns(F.col("topic"))
    positions = messages.where(is_basket_topic(F.col("topic")))
    if dedupe_positions:
        positions = positions.dropDuplicates(POSITION)
    routed = positions.select(*POSITION, "timestamp", "value",
                              cols["city"].alias("city"), cols["retail_id"].alias("retail_id"))
    decoded = parse_once(routed, [*POSITION, "timestamp", "city", "retail_id"],
                          value_text(F.col("value")), schemas.BASKET_VALUE)
    complete = (_has_type("txn_id", "STRING") & (json_field("txn_id", "string") != "")
                & json_field("shopping_list", "array<variant>").isNotNull())
    clean = F.col("v._corrupt_record").isNull() & F.col("v.shopping_list").isNotNull()
    reason = (F.when(~is_json_object(), F.lit("corrupt"))
              .when(~complete, F.lit("incomplete")))
    return decoded.select(
        *POSITION, "timestamp", "city", "retail_id", "raw",
        F.coalesce("v.txn_id", json_field("txn_id", "string")).alias("txn_id"),
        parse_date(F.coalesce("v.date", json_field("date", "string"))).alias("date"),
        F.coalesce("v.client_id", json_field("client_id", "string")).alias("client_id"),
        F.coalesce("v.total_cost", json_field("total_cost", "decimal(12,2)")).alias("total_cost"),
        F.when(clean, F.col("v.shopping_list")).otherwise(json_objects("shopping_list", schemas.BASKET_LINE)).alias("shopping_list"),
        reason.alias("reason"),
    )


MESSAGE_COLUMNS = [*POSITION, "timestamp", "city", "retail_id", "txn_id", "date",
                   "client_id", "total_cost", "shopping_list"]


def read_messages(messages: DataFrame) -> DataFrame:
    """Accepted basket messages, one row per log position."""
    decoded = decode_baskets(messages)
    return decoded.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Basket messages set aside, with the reason and the raw text.

    Copies are removed among the bad messages only, so the good ones are not shuffled.
    """
    decoded = decode_baskets(messages, dedupe_positions=False)
    return decoded.where(F.col("reason").isNotNull()).select(
        *POSITION, "timestamp", "raw", "reason").dropDuplicates(POSITION)


TRANSACTION_COLUMNS = ["txn_id", "retail_id", "city", "arrival", "date", "client_id",
                       "total_cost", "shopping_list"]


#: What the store fold reads of a basket.
EVENT_COLUMNS, EVENT_FIELDS = ["txn_id", "retail_id", "arrival", "shopping_list"], ["upc", "quantity"]
#: With id, store and arrival, these tell the copies of a basket apart.
COPY_COLUMNS = ["city", "partition", "offset"]


def chosen_fields(lines: str, fields: list[str]) -> Column:
    return F.transform(lines, lambda x: F.struct(*(x[f].alias(f) for f in fields)))


def read_copies(messages: DataFrame) -> DataFrame:
    """What the store fold reads of every copy of each basket."""
    decoded = decode_baskets(messages, dedupe_positions=False).where(F.col("reason").isNull())
    return decoded.withColumn("arrival", F.col("timestamp")).withColumn(
        "shopping_list", chosen_fields("shopping_list", EVENT_FIELDS)).select(*EVENT_COLUMNS, *COPY_COLUMNS)


def later_copies(messages: DataFrame, applied: DataFrame | None = None) -> DataFrame:
    """The copies that do not count: all but the first of a basket, and any of a basket ``applied`` (``txn_id``) before.

    Only ids and positions move between machines.  A row read twice has one position, so both count as first.
    """
    order = Window.partitionBy("txn_id").orderBy("arrival", "partition", "offset", F.concat_ws(".", "city", "retail_id"))
    copies = read_copies(messages).drop("shopping_list").withColumn("later", F.rank().over(order) > 1)
    if applied is not None:
        copies = copies.join(applied.select("txn_id", F.lit(True).alias("applied")), "txn_id", "left") \
            .withColumn("later", F.col("later") | F.col("applied").isNotNull()).drop("applied")
    return copies.where("later").drop("later")


def lines_text(lines: str, fields: list[str]) -> Column:
    """Basket lines as short text: it takes less space than nested rows when baskets move."""
    return F.to_json(F.transform(lines, lambda x: F.when(x.isNotNull(), F.array(*(x[f].cast("string") for f in fields)))))


def lines_from_text(text: str, fields: list[str]) -> Column:
    """The lines that `lines_text` wrote."""
    return F.transform(F.from_json(text, "array<array<string>>"), lambda x: F.when(x.isNotNull(), F.struct(*(
        x[i].cast(schemas.BASKET_LINE[f].dataType).alias(f) for i, f in enumerate(fields)))))


def first_copy_per_txn(copies: DataFrame) -> DataFrame:
    """One row per ``txn_id``: its smallest ``copy``, a struct that begins with the arrival position.

    A single aggregate with map-side partial aggregation, so a hot store or a
    heavily redelivered basket does not gather its rows in one task.
    """
    return copies.groupBy("txn_id").agg(F.min("copy").alias("copy")).select("txn_id", "copy.*")


def read_transactions(messages: DataFrame, columns: list[str] | None = None, fields: list[str] | None = None,
                      ids: DataFrame | None = None) -> DataFrame:
    """The transaction table: one row per basket id, redeliveries removed.

    Only the chosen ``columns``, and of the lines only the chosen ``fields``, move
    between machines.  ``ids`` (``txn_id``) limits the table to these baskets.  A row
    read twice is an exact copy, so the first-copy aggregate already
    collapses it; positions need no separate deduplication here.
    """
    columns = columns or TRANSACTION_COLUMNS
    decoded = decode_baskets(messages, dedupe_positions=False).where(F.col("reason").isNull())
    fields = fields or schemas.BASKET_LINE.names
    decoded = decoded.withColumn("shopping_list", lines_text("shopping_list", fields))
    # The topic gives the store and the city again afterwards.
    content = [c for c in columns if c in ("date", "client_id", "total_cost", "shopping_list")]
    copies = decoded.select("txn_id", F.struct("timestamp", "partition", "offset", "topic", *content).alias("copy"))
    first = first_copy_per_txn(copies if ids is None else copies.join(ids, "txn_id", "left_semi"))
    derived = {**route_columns(F.col("topic")), "arrival": F.col("timestamp"),
               "shopping_list": lines_from_text("shopping_list", fields)}
    return first.select(*(derived[c].alias(c) if c in derived else c for c in columns))


def dedupe_redelivered_baskets(messages: DataFrame) -> DataFrame:
    """Basket ids that arrived at two or more log positions."""
    accepted = read_messages(messages)
    order = F.struct("timestamp", "partition", "offset")
    return (accepted.groupBy("txn_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("timestamp").alias("first_arrival"),
                 F.max("timestamp").alias("last_arrival"),
                 F.min_by("retail_id", order).alias("retail_id"))
            .where(F.col("copies") >= 2)
            .select("txn_id", "retail_id", "copies", "first_arrival", "last_arrival"))


def decode_deliveries(messages: DataFrame) -> DataFrame:
    """Well-formed deliveries of the receive topics, every copy (no deduplication)."""
    receipts = messages.where(topic_parts(F.col("topic")).getItem(1) == "receiveorder")
    decoded = parse_once(receipts, ["topic", "partition", "offset", "timestamp"],
                          value_text(F.col("value")), schemas.ORDER_VALUE)
    good = decoded.where(
        is_json_object() & _has_type("order_id", "STRING") & _has_type("retail_id", "STRING")
        & _has_type("upc", "STRING") & _has_type("quantity", "BIGINT") & F.col("v.quantity").isNotNull())
    return good.select("topic", "partition", "offset", "timestamp",
                       F.col("v.order_id").alias("order_id"), F.col("v.retail_id").alias("retail_id"),
                       F.col("v.upc").alias("upc"), F.col("v.quantity").alias("quantity"))


def read_deliveries(messages: DataFrame) -> DataFrame:
    """Warehouse deliveries from the receive topics, one per ``order_id``.

    A delivery is a JSON object with string ``order_id``, ``retail_id`` and
    ``upc`` and an integer ``quantity``; the first copy by arrival position
    counts, arriving at its timestamp.  The store is the value's retail_id.
    """
    order = F.struct("timestamp", "partition", "offset")
    payload = F.struct("retail_id", "upc", "quantity", F.col("timestamp").alias("arrival"))
    return (decode_deliveries(messages).groupBy("order_id")
            .agg(F.min_by(payload, order).alias("d"))
            .select("order_id", "d.retail_id", "d.upc", "d.quantity", "d.arrival"))


def encode_messages(df: DataFrame, topic: Column, key: Column | None,
                    fields: list[str]) -> DataFrame:
    """Rows as log messages: ``topic``, ``key`` bytes and a JSON ``value``.

    Null fields are left out of the JSON object.
    """
    value = F.to_json(F.struct(*fields), {"timestampFormat": JSON_OPTIONS["timestampFormat"]})
    key_col = F.encode(key, "UTF-8") if key is not None else F.lit(None).cast("binary")
    return df.select(topic.alias("topic"), key_col.alias("key"),
                     F.encode(value, "UTF-8").alias("value"))


def decode_transactions_from_valid_topics(messages: DataFrame) -> DataFrame:
    """Accepted baskets re-read from ``<city>.<retail_id>.validtxns`` topics.

    Log positions are deduplicated when the messages carry them.
    """
    cols = route_columns(F.col("topic"))
    valid = messages.where(is_valid_topic(F.col("topic")))
    if all(c in messages.columns for c in POSITION):
        valid = valid.dropDuplicates(POSITION)
    text = value_text(F.col("value"))
    decoded = valid.select(
        "timestamp", cols["city"].alias("city"), cols["retail_id"].alias("retail_id"),
        F.from_json(text, schemas.BASKET_VALUE, JSON_OPTIONS).alias("v"))
    return decoded.where(F.col("v.txn_id").isNotNull()).select(
        "timestamp", "city", "retail_id",
        F.col("v.txn_id").alias("txn_id"),
        parse_date(F.col("v.date")).alias("date"),
        F.col("v.client_id").alias("client_id"),
        F.col("v.total_cost").alias("total_cost"),
        F.col("v.shopping_list").alias("shopping_list"))


def write_basket_file(transactions: DataFrame, path: str) -> None:
    """Write baskets as JSON Lines (one basket per line, splittable on read)."""
    (transactions.select("txn_id", "retail_id", "city", "arrival", "date", "client_id",
                         "total_cost", "shopping_list")
     .write.mode("overwrite").option("timestampFormat", JSON_OPTIONS["timestampFormat"])
     .json(path))


def read_basket_file(spark, path: str, multi_line: bool = False) -> DataFrame:
    """Read baskets from JSON Lines, or from JSON arrays with ``multi_line``.

    The schema is declared; nothing is inferred.
    """
    return (spark.read.schema(schemas.TRANSACTION)
            .option("multiLine", multi_line)
            .option("timestampFormat", JSON_OPTIONS["timestampFormat"])
            .json(path))
