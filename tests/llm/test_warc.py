"""Archives written and read back, and archives damaged on purpose."""

from __future__ import annotations

import glob
import gzip
import hashlib

import pytest

from featurekit.llm import warc


def _expected(pages):
    first = {}
    for page_id, _, html in pages:
        data = (html or "").encode()
        if len(data) >= 100 and page_id is not None:
            first[data] = min(page_id, first.get(data, page_id))
    out = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        origin = first.get(data, page_id)
        revisit = origin != page_id
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", origin if revisit else None))
    return sorted(out, key=repr)


def test_round_trip(spark, scratch):
    big = "é" * 9_000_000  # above 16 MiB
    pages = [(i, f"http://x.example/{i}", f"<p>{i % 7}</p>" * (i % 5 * 10)) for i in range(60)]
    pages += [(70, None, None), (71, "http://x.example/a b\r\nc", ""), (72, "u", big), (73, "u", big), (None, "u", "n" * 200), (80, "u", "n" * 200)]
    pages += [(90, "u", "r" * 150), (90, "u", "r" * 150), (91, "u", "r" * 150), (None, "u", "alone" * 50), (None, "u", "alone" * 50)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = sorted((tuple(r) for r in warc.archive_pages(df).collect()), key=repr)
    assert got == _expected(pages)
    folder = f"{scratch}/warc-files"
    warc.write_archives(df, folder)
    # Any gzip reader takes the files, and payloads come back whole.
    assert all(gzip.open(f).read().startswith(b"WARC/1.1\r\n") for f in glob.glob(f"{folder}/part-*"))
    payloads = {bytes(r.payload) for r in warc.read_archives(spark, folder).collect() if r.payload is not None}
    assert payloads == {(h or "").encode() for _, _, h in pages}


def test_damage_is_reported():
    good = warc.pack_record("urn:page:1", "u", b"abc", hashlib.sha256(b"abc").hexdigest(), None, "2026-01-01T00:00:00Z")
    wrong = warc.pack_record("urn:page:1", "u", b"abc", "0" * 64, None, "2026-01-01T00:00:00Z")
    assert len(list(warc.read_records(memoryview(good + good)))) == 2
    for data in (good[:-9], good + b"junk junk junk", wrong):
        with pytest.raises((ValueError, warc.zlib.error)):
            list(warc.read_records(memoryview(data)))


def test_empty_table(spark):
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
