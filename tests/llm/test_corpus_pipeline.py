"""The corpus stages on documents that repeat or have no id; all texts are made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_documents_without_an_id_and_repeats(spark, scratch):
    rows = [(1, "one text about the sea and ships"), (1, "one text about the sea and ships"),
            (None, "another text on mountains in winter"), (None, "a third one that tells of trains"), (2, "cities by night, seen from above")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(os.path.join(scratch, "labels.parquet"))
    good = corpus_pipeline.keep_good(spark, documents, scratch)
    assert sorted(r.text for r in good.collect()) == sorted(text for _, text in rows)
    found = corpus_pipeline.keep_first_of_similar(spark, good, scratch).collect()
    assert sorted(r.text for r in found) == sorted({text for _, text in rows})
    assert len({r.doc_id for r in found}) == 4 and None not in {r.doc_id for r in found}


def test_texts_of_unknown_languages_go(spark, scratch):
    german, english = "der die das und nicht ein schoen strasse " * 9, "the and with this that only from was " * 9
    rows = [(i, t, lang, "s", 1) for i, (t, lang) in enumerate([(german, "de"), (english, "en")] * 10)]
    rows += [(90, "吾輩は猫である 名前はまだ無い " * 9, None, "s", 1), (91, None, None, "s", 1), (92, english, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_language(spark, documents, scratch)
    assert {r.doc_id for r in kept.collect()} == {*range(20), 92} and kept.columns == documents.columns
    hidden = corpus_pipeline.hide_personal_data(spark, documents.withColumn("text", F.lit("card 4111 1111 1111 1111")), scratch)
    assert hidden.columns == documents.columns and not any("4111 1111 1111 1111" in r.text for r in hidden.collect())


def test_whole_run(spark, scratch):
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    good = "the and with this that only from was {0} {0}{0} by {0}x more or less as they say in {0}y"
    rows = [(i, good.format(chr(97 + i % 26) * (2 + i // 26)) if i % 2 else "$$$ win $$$ now " * 9, "en", "s", 1) for i in range(40)]
    documents = spark.createDataFrame(rows + rows[1:2], "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in packed} == {*range(1, 40, 2)}
    documents.limit(0).write.parquet(f"{scratch}/none/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
