"""Web archives (WARC) with a two-level capture index.

Pages are written as gzip-compressed records.  A page whose content was archived
before becomes a revisit record that refers to the first one.

The index is sorted by address with the host reversed, so a site's captures are
neighbours.  Each index file holds compressed blocks of captures, and at its end
a directory with the first key of each block.  A lookup searches the files' first
keys, then the directory, and reads one block; the record itself is read by its
place in the archive.  Lookups are sorted the same way, so a task reads each
block once.

Tasks write under names of their own, and only files that Spark's committed
tables name count; a lost task leaves an unused file at most.

Defined cases: null content is empty; a null address is archived as an empty one;
addresses that repeat are captures of their own, told apart by the page's id;
pages with equal content refer to the smallest id; a page without an id is
archived in full and found by its address among those without one; an empty table
gives an empty archive; columns other than id, url and html are ignored.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import struct
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import shared_files, shared_folder, written

#: Captures in a compressed block of the index.
BLOCK_CAPTURES = 1000
#: Neighbouring records are read together, up to so many bytes.
READ_BYTES = 4 << 20
#: Content of fewer bytes is archived again rather than referred to.
LEAST_REVISIT_BYTES = 0

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Stands for a missing id in the index; like null in Spark, it sorts before all others.
_NO_ID = -(1 << 63) - 1
_CAPTURE = "key string, page_id long, file string, offset long, length long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


@dataclass
class Archive:
    """Where an archive lies; ``parts``: first key and name of each index file, in order."""

    folder: str
    parts: list[tuple[tuple[str, int], str]]


def reversed_host_key(url: Column) -> Column:
    """``http://www.site.org/a`` as ``org,site,www)/a``; the scheme doesn't count."""
    address = F.coalesce(F.regexp_replace(url, "(?s)^[^/?#]*?://", ""), F.lit(""))
    host = F.regexp_extract(address, "(?s)^[^/?#]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","), F.lit(")"),
                    F.substring(address, F.length(host) + 1, F.length(address)))


def _id_text(name: str) -> Column:
    """An id as text: pandas would turn a column of numbers with nulls into floats, which round large ones."""
    return F.col(name).cast("string").alias(name)


def _ids(texts: pd.Series) -> pd.Series:
    """The numbers of `_id_text`, exact, with None for null."""
    return pd.Series([None if pd.isna(t) else int(t) for t in texts], index=texts.index, dtype=object)


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(data) + packer.flush()


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if first is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}",
             f"WARC-Record-ID: <urn:{f'uuid:{uuid.uuid4()}' if page_id is None else f'page:{page_id}'}>", f"WARC-Date: {date}",
             "WARC-Target-URI: " + quote(url or "", safe="!#$%&'()*+,/:;=?@[]~"), f"WARC-Payload-Digest: sha1:{digest}"]
    if first is not None:
        lines += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <urn:page:{first}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return _gzip("\r\n".join(lines).encode() + body + b"\r\n\r\n")


def parse_record(data: bytes) -> dict:
    """A compressed record's fields, as in `RECORD`; the digest is taken anew from the content there is."""
    head, _, body = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    first = fields.get("WARC-Refers-To")
    if first is None and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the content of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(name[len("<urn:page:"):-1]) if name.startswith("<urn:page:") else None
    return {"page_id": number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": None if first is None else number(first),
            "payload_bytes": size, "payload_digest": digest, "payload": None if first is not None else payload}


def write_archive(pages: DataFrame, least_revisit_bytes: int = LEAST_REVISIT_BYTES,
                  date: dt.datetime | None = None) -> Archive:
    """Archive and index ``pages`` (page_id, url, html) in a fresh shared folder."""
    spark = pages.sparkSession
    folder = shared_folder(spark, "archive")
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))

    digests = pages.where(F.octet_length("html") >= least_revisit_bytes).select("page_id", F.sha1("html").alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    # Written, so that Spark knows its size and shuffles the pages only if there are many revisits.
    revisits = written(digests.join(first, "digest").where("page_id != refers_to")
                       .select("page_id", "refers_to").distinct(), "revisits")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out, at = f"pages-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if out is None:
                files, path = shared_files(folder)
                files.create_dir(path, recursive=True)
                out = files.open_output_stream(f"{path}/{name}", compression=None)
            places = []
            page_ids = _ids(batch["page_id"])
            for page_id, url, html, refers_to in zip(page_ids, batch["url"], batch["html"], _ids(batch["refers_to"])):
                data = _record(page_id, url, html.encode("utf-8"), refers_to, stamp)
                out.write(data)
                places.append((at, len(data)))
                at += len(data)
            yield pd.DataFrame({"key": batch["key"], "page_id": page_ids, "file": name,
                                "offset": [p[0] for p in places], "length": [p[1] for p in places]})
        if out is not None:
            out.close()

    captures = written(pages.join(revisits, "page_id", "left")
                       .select(_id_text("page_id"), "url", "html", _id_text("refers_to"), reversed_host_key(F.col("url")).alias("key"))
                       .mapInPandas(write, _CAPTURE), "captures")
    return Archive(folder, _write_index(captures, folder))


def _write_index(captures: DataFrame, folder: str) -> list[tuple[tuple[str, int], str]]:
    """Write the sorted index files; first key and name of each: one for each shuffle partition at most."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out, first, directory, waiting = f"index-{uuid.uuid4().hex}", None, None, [], []

        def flush() -> None:
            data = _gzip(json.dumps(waiting).encode())
            directory.append([*waiting[0][:2], out.tell(), len(data)])
            out.write(data)
            waiting.clear()

        for batch in batches:
            if out is None:
                files, path = shared_files(folder)
                out = files.open_output_stream(f"{path}/{name}", compression=None)
            batch["page_id"] = _ids(batch["page_id"].fillna(str(_NO_ID)))
            for row in batch.itertuples(index=False, name=None):
                waiting.append(row)
                if len(waiting) == BLOCK_CAPTURES:
                    flush()
        if out is not None:
            if waiting:
                flush()
            start, data = out.tell(), _gzip(json.dumps(directory).encode())
            out.write(data + struct.pack("<QQ", start, len(data)))
            out.close()
            key, page_id = directory[0][:2]
            yield pd.DataFrame([(key, str(page_id), name)], columns=["key", "page_id", "file"])

    partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = written(captures.repartitionByRange(partitions, "key", "page_id").sortWithinPartitions("key", "page_id")
                    .select("key", _id_text("page_id"), "file", "offset", "length")
                    .mapInPandas(write, "key string, page_id string, file string"), "index-parts")
    return sorted(((r.key, int(r.page_id)), r.file) for r in parts.collect())


class _Index:
    """Searches index files; keeps the directory and the block used last."""

    def __init__(self, archive: Archive) -> None:
        self._files, self._path = shared_files(archive.folder)
        self._parts = archive.parts
        self._part = self._block = None

    def _open(self, part: int) -> None:
        if part != self._part:
            self._part, self._block = part, None
            self._input = self._files.open_input_file(f"{self._path}/{self._parts[part][1]}")
            size = self._input.size()
            start, length = struct.unpack("<QQ", self._input.read_at(16, size - 16))
            self._directory = json.loads(zlib.decompress(self._input.read_at(length, start), wbits=31))
            self._firsts = [(key, page_id) for key, page_id, _, _ in self._directory]

    def captures(self, key: str, page_id: int) -> Iterator[list]:
        """All captures of one page: those with its key and id."""
        wanted = (key, page_id)
        # Repeats may begin in an earlier part or block than the last that starts at or before the key.
        part = max(0, bisect_left(self._parts, wanted, key=lambda p: p[0]) - 1)
        while part < len(self._parts) and self._parts[part][0] <= wanted:
            self._open(part)
            block = max(0, bisect_left(self._firsts, wanted) - 1)
            while block < len(self._firsts) and self._firsts[block] <= wanted:
                if block != self._block:
                    _, _, start, length = self._directory[block]
                    self._rows = json.loads(zlib.decompress(self._input.read_at(length, start), wbits=31))
                    self._keys, self._block = [(r[0], r[1]) for r in self._rows], block
                yield from self._rows[bisect_left(self._keys, wanted):bisect_right(self._keys, wanted)]
                block += 1
            part += 1


def look_up(archive: Archive, pages: DataFrame) -> DataFrame:
    """Captures (file, offset, length) of ``pages``, given by page_id and url."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = _Index(archive)
        for batch in batches:
            rows = [(key, page_id, *row[2:]) for key, page_id in zip(batch["key"], _ids(batch["page_id"]))
                    for row in index.captures(key, _NO_ID if page_id is None else page_id)]
            yield pd.DataFrame(rows, columns=["key", "page_id", "file", "offset", "length"], dtype=object)

    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pages.select(reversed_host_key(F.col("url")).alias("key"), F.col("page_id").cast("long").alias("page_id")) \
        .distinct().repartitionByRange(partitions, "key", "page_id").sortWithinPartitions("key", "page_id") \
        .select("key", _id_text("page_id")).mapInPandas(find, _CAPTURE)


def read_records(archive: Archive, captures: DataFrame) -> DataFrame:
    """The records (`RECORD`) at the places that ``captures`` name."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = shared_files(archive.folder)
        name = source = None
        for batch in batches:
            places, at = list(zip(batch["file"], batch["offset"].tolist(), batch["length"].tolist())), 0
            while at < len(places):
                file, start, _ = places[at]
                if file != name:
                    name, source = file, files.open_input_file(f"{path}/{file}")
                last, end = at, start
                while last < len(places) and places[last][:2] == (file, end) and (last == at or end - start < READ_BYTES):
                    end += places[last][2]
                    last += 1
                data = source.read_at(end - start, start)
                yield pd.DataFrame([parse_record(data[o - start:o - start + n]) for _, o, n in places[at:last]], dtype=object)
                at = last

    partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return captures.select("file", "offset", "length").repartitionByRange(partitions, "file", "offset").sortWithinPartitions("file", "offset") \
        .mapInPandas(read, RECORD)
