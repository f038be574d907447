"""WARC archives: pages come back whole, equal payloads once."""

import hashlib

from ionospark.llm import warc


def test_round_trip(spark, tmp_path):
    big = "é" * 150_000 + "WARC/1.1\r\n\r\n" + "x\n" * 100_000
    # made up for the tests: null, empty, short, repeated and oversized pages
    rows = [(5, "http://a/b c", "p" * 200), (3, "http://a", "p" * 200), (9, None, "p" * 200), (1, "u", None), (2, "u", ""),
            (4, "u", "short"), (6, "u", "short"), (7, "u", big), (8, "u", big), (None, "u", "p" * 200), (7, "u", big),
            (10, "u", "z" * 99), (11, "u", "z" * 99), (12, "u", "y" * 100), (13, "u", "y" * 100)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    path = str(tmp_path / "archives")
    warc.write_archives(pages, path, segment_bytes=70_001)
    chunks = warc.read_archives(spark, path).collect()
    assert all(c.intact for c in chunks)
    last = [c for c in chunks if c["last"]]
    assert len(last) == len(rows)
    html = {str(i): (h or "").encode() for i, _, h in rows}
    revisits = {"5": "3", "9": "3", "None": "3", "8": "7", "13": "12"}
    for c in last:
        page = c.record_id[10:-1].replace("null", "None")
        assert c.payload_bytes == len(html[page])
        assert c.payload_digest == hashlib.sha256(html[page]).hexdigest()
        assert c.record_type == ("revisit" if page in revisits else "response")
        assert c.refers_to == (f"<urn:page:{revisits[page]}>" if page in revisits else None)
    for page in ("1", "3", "4"):
        own = sorted((c.chunk, c.data) for c in chunks if c.record_id == f"<urn:page:{page}>")
        assert b"".join(d for _, d in own) == html[page]
    own = [c for c in chunks if c.record_id == "<urn:page:7>"]
    assert len(own) > 4 and max(len(c.data) for c in own) <= warc.CHUNK_BYTES
    assert sum(len(c.data) for c in own) == 2 * len(html["7"])


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
