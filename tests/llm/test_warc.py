"""Archives of made-up pages, written, normalised and read back."""

from __future__ import annotations

import gzip
import hashlib

from recordflow.llm.warc import normalise_archives, read_archives, read_member, read_records, write_archives

LONG = "<p>" + "é" * 600 + "</p>"
PAGES = [
    (1, "http://a.example/1", LONG), (2, "http://a.example/2", LONG), (5, "http://a.example/5", LONG),
    (3, None, "short"), (4, "http://a.example/ x\r\ny", "short"), (6, "http://a.example/6", None),
    (7, "http://a.example/7", ""), (8, "http://a.example/8", "WARC/1.1\r\n\r\n" * 200), (None, "http://a.example/n", "x" * 2000),
]


def test_round_trip(spark, scratch_dir):
    pages = spark.createDataFrame([(*p, "other") for p in PAGES], "page_id long, url string, html string, digest string")
    whole = write_archives(pages.repartition(2), scratch_dir)
    records = normalise_archives(whole, scratch_dir)
    found = {r.page_id: r for r in read_archives(records, scratch_dir).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id in (1, 2)
        assert (row.record_type, row.refers_to) == (("revisit", 5) if revisit else ("response", None))


def test_every_record_is_a_member_of_its_own(spark, scratch_dir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    whole = write_archives(pages.coalesce(1), scratch_dir)
    (name,) = [r.name for r in normalise_archives(whole, scratch_dir).collect()]
    with gzip.open(f"{scratch_dir}/{whole.first().name}") as a, gzip.open(f"{scratch_dir}/{name}") as b:
        assert a.read() == b.read()
    lines = open(f"{scratch_dir}/{name}.index").read().splitlines()
    assert len(lines) == len(PAGES)
    with open(f"{scratch_dir}/{name}", "rb") as archive, gzip.open(f"{scratch_dir}/{name}") as stream:
        for line, (fields, block, _) in zip(reversed(lines), reversed(list(read_records(stream)))):
            offset, length, record_id = line.split(" ")
            assert read_member(archive, int(offset), int(length)) == (fields, block)
            assert fields["warc-record-id"] == record_id


def test_no_pages(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    whole = write_archives(pages, scratch_dir)
    assert read_archives(normalise_archives(whole, scratch_dir), scratch_dir).collect() == []
