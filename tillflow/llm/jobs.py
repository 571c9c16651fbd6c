"""Training-data jobs over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds the Parquet tables ``documents``, ``labels``, ``pages``,
``embeddings`` and ``benchmark``.  Every job covers its whole table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import (
    codes, language, neighbours, packing, pseudonyms, quality, ranked_search, repeats, simhash, tokens, top_scores, url_filter,
    warc)
from tillflow.llm.storage import written


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of both results."""
    return tokens.round_trip(_table(spark, folder, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences; one row for each piece of a document."""
    return packing.pack(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and its group of near-duplicates."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model learned from the documents that are not held out."""
    documents = _table(spark, folder, "documents")
    model = language.train(documents.where(~language.held_out()))
    return documents.select("doc_id", language.held_out().alias("held_out"),
                            language.identify(F.col("text"), model).alias("found")) \
        .select("doc_id", "held_out", "found.*")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's importance weight, and whether it was drawn as resembling good documents."""
    return quality.resample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text with pseudonyms in place of personal data, and their number."""
    return _table(spark, folder, "documents").select(
        "doc_id", pseudonyms.pseudonymised(F.col("text"), pseudonyms.session_key(spark)).alias("found")) \
        .select("doc_id", "found.*")


def judged_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by rule or by the character models."""
    return url_filter.judge(_table(spark, folder, "pages")).select("page_id", "host", "path", "rule", "verdict", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then look each up in the capture index and read its record back."""
    archive = warc.write_archive(_table(spark, folder, "pages"))
    return warc.read_records(archive, warc.look_up(archive, _table(spark, folder, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product, for every vector whose id is divisible by 20."""
    return top_scores.top_scores(_table(spark, folder, "embeddings"), F.col("id") % 20 == 0, 20)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest vectors found by cosine, for every vector whose id is divisible by 50."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("id") % 50 == 0, 5)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stays for its text, the newest, and the size of their group."""
    return repeats.exact_duplicates(_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code with its error, the error of all vectors of its label, and a digest of the codebooks."""
    coded, codebooks = codes.compress(_table(spark, folder, "embeddings"), label_column="label")
    coded = written(coded, "codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.swapaxes(0, 1).ravel().tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item's words best."""
    index = ranked_search.build_index(_table(spark, folder, "documents"))
    return ranked_search.search(index, _table(spark, folder, "benchmark"), 20).withColumnRenamed("query_id", "item_id")
