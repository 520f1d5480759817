"""Headers of archive records."""

from __future__ import annotations

from changelake.llm.web_archive import read_archive, write_archive


def test_revisits_name_their_profile(spark):
    pages = spark.createDataFrame([(1, "http://a.test", "<p>"), (2, "http://b.test", "<p>")], "page_id long, url string, html string")
    records = {r.page_id: r for r in read_archive(spark, write_archive(pages, "2024-06-24T00:00:00Z")).collect()}
    assert (records[1].record_type, records[1].refers_to, records[2].record_type) == ("revisit", 2, "response")
    assert "\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n" in records[1].headers
    assert "WARC-Profile" not in records[2].headers
