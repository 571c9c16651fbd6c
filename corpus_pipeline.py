"""The training corpus from raw documents: filtered, deduplicated, without personal data, packed.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of the documents.

A document without an id gets a negative one from its content.  Rows with the same
id are one document, of which one row is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import language, packing, pseudonyms, quality, simhash
from tillflow.llm.storage import written

#: A document needs a language that holds so much of its letters.
LEAST_LANGUAGE_SHARE = 0.5


def with_ids(documents: DataFrame) -> DataFrame:
    """The documents, with an id from its content for each that has none."""
    content = F.xxhash64(*(c for c in documents.columns if c != "doc_id")).bitwiseOR(F.lit(-1 << 63))
    return documents.withColumn("doc_id", F.coalesce("doc_id", content))


def one_row_each(documents: DataFrame) -> DataFrame:
    """One row for each id; only rows whose id repeats are compared."""
    repeated = written(documents.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    chosen = documents.join(repeated, "doc_id", "left_semi").groupBy("doc_id") \
        .agg(F.min_by(F.struct(*documents.columns), F.xxhash64(*documents.columns)).alias("row")).select("row.*")
    return documents.join(repeated, "doc_id", "left_anti").select(*documents.columns).union(chosen)


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents drawn as resembling those with good labels."""
    documents = with_ids(documents)
    drawn = quality.resample(documents, spark.read.parquet(f"{folder}/labels.parquet")).where("kept")
    return documents.join(drawn.select("doc_id"), "doc_id", "left_semi")


def keep_one_language(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents of which a known language holds at least half; none of the others is in one language."""
    model = language.train(documents)
    return documents.where(language.identify(F.col("text"), model)["score"] >= LEAST_LANGUAGE_SHARE)


def keep_first_of_similar(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    first = simhash.near_duplicates(documents).where("doc_id = component_id")
    return one_row_each(documents.join(first.select("doc_id"), "doc_id", "left_semi"))


def hide_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms in place of personal data."""
    found = pseudonyms.pseudonymised(F.col("text"), pseudonyms.session_key(spark))
    changed = documents.select(F.struct("*").alias("old"), found.alias("new"))
    length = F.when(F.col("new.replaced") > 0, F.length("new.text").cast("long")).otherwise(F.col("old.n_chars"))
    new = {"text": F.col("new.text"), "n_chars": length}
    return changed.select(*(new.get(c, F.col("old")[c]).alias(c) for c in documents.columns))


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their ids and their places in training sequences."""
    return packing.pack(documents)


STAGES = [
    ("quality", keep_good),
    ("language", keep_one_language),
    ("near-duplicates", keep_first_of_similar),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each stage's result is written and read back."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
