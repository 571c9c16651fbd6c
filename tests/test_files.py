"""Raw capture and page folders read into the same results as the tables."""

from __future__ import annotations

import json
import os

from tests.conftest import data_dir
from tillflow.operators import catalog
from tillflow.sources.files import read_har_files
from tillflow.sources.tables import read_input


def test_har_folder_gives_the_catalog_of_the_table(spark, scratch):
    captures = read_input(spark, data_dir("sf0.01"), "captures").collect()
    by_file = {}
    for c in sorted(captures, key=lambda c: (c.file_name, c.entry_index, c.capture_id)):
        by_file.setdefault(c.file_name, []).append({
            "startedDateTime": c.captured_at.isoformat(),
            "request": {"url": c.request_url},
            "response": {"status": c.status,
                         "content": {"mimeType": c.mime_type, "text": c.content_text}}})
    folder = os.path.join(scratch, "har")
    os.makedirs(folder)
    for name, entries in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            json.dump({"log": {"version": "1.2", "entries": entries}}, f)
    from_files = read_har_files(spark, folder)
    assert from_files.count() == len(captures)
    # Entry positions replace the capture order inside each file.
    got = sorted(catalog.priced_products(catalog.read_har_products(from_files))
                 .drop("capture_id").collect())
    table = spark.createDataFrame(captures, read_input(spark, data_dir("sf0.01"), "captures").schema)
    want = sorted(catalog.priced_products(catalog.read_har_products(table)).drop("capture_id").collect())
    assert got == want
