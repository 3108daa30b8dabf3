"""WARC round trip and assembly, on made-up pages and records."""

from __future__ import annotations

import base64
import hashlib

from tillroll.llm import warc


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    page = "<html>é\r\n\r\nWARC/1.1\r\n</html>"
    rows = [(5, "https://a.example/x?y=1", page, "clash"), (2, "https://b.example/", page, "clash"), (3, None, None, "clash"),
            (1, "bad url\r\n with lines", "", "clash"), (9, "https://c.example", "long " * 100000, "clash"), (None, "https://d.example", page, "clash")]
    pages = spark.createDataFrame(rows + [rows[4]], "page_id long, url string, html string, type string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in warc.page_captures(spark, str(tmp_path)).collect()}
    assert len(found) == 6
    for page_id, _, html, _ in rows:
        assert found[page_id].payload_digest == digest(html)
        assert found[page_id].payload_bytes == len((html or "").encode())
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        5: ("revisit", 2), 2: ("response", None), 3: ("revisit", 1), 1: ("response", None), 9: ("response", None),
        None: ("revisit", 2)}
    warc.write_captures(pages, f"{tmp_path}/all", revisit_bytes=1)
    records = warc.read_records(spark, f"{tmp_path}/all").collect()
    assert sorted(bytes(r.payload).decode() for r in records if r.type == "response") == sorted(["", "", page, "long " * 100000, "long " * 100000])
    warc.write_captures(pages.limit(0), f"{tmp_path}/none")
    assert warc.read_records(spark, f"{tmp_path}/none").collect() == []


def test_assembly(spark):
    # Made-up records: ids are letters, links go either way or through another record.
    rows = [("a", "response", ["b"]), ("b", "request", []), ("c", "metadata", ["b"]), ("d", "revisit", []),
            ("e", "metadata", ["d"]), ("e", "metadata", ["d"]), ("f", "metadata", ["d"]), ("g", "request", ["lost"]),
            ("h", "response", []), (None, "request", ["a"]), ("i", None, None)]
    records = spark.createDataFrame(rows, "record_id string, type string, concurrent_to array<string>")
    found = {r.capture.record_id: (r.request and r.request.record_id, sorted(m.record_id for m in r.metadata))
             for r in warc.assemble(records).collect()}
    assert found == {"a": ("b", ["c"]), "d": (None, ["e", "f"]), "h": (None, [])}
