"""Archives read back as they were written. The pages are made up."""

import base64
import hashlib

from meteolake.llm.warc import read_archives, record_name, write_archives

PAGES = [(3, "http://a.example/x", "<p>same</p>"), (1, "http://a.example/y", "<p>same</p>"), (2, None, "<p>é🙂\r\n\r\n</p>"), (4, "http://a.example/\r\nX: 1", None),
         (5, "http://a.example/z", ""), (None, "http://a.example/n", "<p>same</p>"), (1, "http://a.example/y", "<p>same</p>"), (None, "u", "alone"),
         (9, "http://a.example/big", "long text " * 200_000)]
SCHEMA = "page_id long, url string, html string"


def test_round_trip(spark, tmp_path):
    index = write_archives(spark.createDataFrame(PAGES, SCHEMA), f"file://{tmp_path}")
    records = read_archives(index).collect()
    assert len(records) == len(PAGES) and index.select("bundle").distinct().count() >= 1
    found = {(r["record_id"], r["payload_digest"]): r for r in records}
    first = {"<p>same</p>": 1, "": 4}
    for page, _, html in PAGES:
        payload = (html or "").encode()
        r = found[record_name(page), base64.b32encode(hashlib.sha1(payload).digest()).decode()]
        assert r["payload_bytes"] == len(payload)
        revisit = first.get(html or "", page) != page
        assert r["record_type"] == ("revisit" if revisit else "response")
        assert r["refers_to"] == (record_name(first[html or ""]) if revisit else None)
        assert r["payload"] is None if revisit else bytes(r["payload"]) == payload


def test_one_record_is_read_from_its_frame(spark, tmp_path):
    index = write_archives(spark.createDataFrame(PAGES, SCHEMA), f"file://{tmp_path}")
    rows = read_archives(index.where(index["record_id"] == record_name(2))).collect()
    assert [bytes(r["payload"]).decode() for r in rows] == [PAGES[2][2]]


def test_empty_table(spark, tmp_path):
    assert read_archives(write_archives(spark.createDataFrame([], SCHEMA), f"file://{tmp_path}")).count() == 0


def test_frames_are_dealt_to_all_readers(spark):
    index = spark.createDataFrame([("b", frame, "r", 0, 1) for frame in range(100)], "bundle string, frame int, record_id string, offset long, length long")
    plan = read_archives(index)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and plan.index("REPARTITION_BY_NUM") < plan.index("ObjectHashAggregate")
