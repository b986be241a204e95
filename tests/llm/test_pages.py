"""Web archives and URL lists, over small rows that the tests make up."""

import random
from datetime import datetime

import pytest

from orderlens.llm import url_filters, warc


def test_archives_round_trip(spark, scratch):
    html = "<p>é" + "same words here " * 50
    pages = [(i, f"http://h/{i}", html if i % 3 == 0 else f"<p>{i}" * i) for i in range(40)]
    pages += [(50, None, None), (51, "http://h/a b", ""), (None, "http://h/x", "no id"), (3, "http://h/3", html)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    warc.write_archives(table, f"{scratch}/all")
    rows = warc.read_archives(spark, f"{scratch}/all").collect()
    assert len(rows) == len(pages)
    last = {}
    for i, _, text in pages:
        last[text or ""] = max(last.get(text or "", -1), -1 if i is None else i)
    for r in rows:
        text = next((t for i, _, t in pages if i == r.page_id), None) or ""
        full = r.page_id is None or last[text] == r.page_id
        assert (r.record_type, r.refers_to) == (("response", None) if full else ("revisit", last[text]))
        assert r.payload_bytes == len(text.encode())
        assert (None if r.payload is None else bytes(r.payload).decode()) == (text if full else None)


def test_large_sets_of_pages_fill_several_archives(spark, scratch):
    pages = spark.range(300).selectExpr("id AS page_id", "concat('http://h/', id) AS url", "repeat(sha2(string(id), 256), 20) AS html").coalesce(1)
    warc.write_archives(pages, f"{scratch}/many", archive_bytes=20_000)
    sizes = [r.length for r in spark.read.format("binaryFile").load(f"{scratch}/many").select("length").collect()]
    assert len(sizes) > 3 and max(sizes) < 200_000
    assert {(r.page_id, bytes(r.payload).decode()) for r in warc.read_archives(spark, f"{scratch}/many").collect()} == {
        (r.page_id, r.html) for r in pages.collect()}


def test_archives_of_small_payloads_and_no_pages(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{scratch}/small", min_revisit_bytes=3)
    assert {r.record_type for r in warc.read_archives(spark, f"{scratch}/small").collect()} == {"response"}
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_broken_records_are_refused():
    good = warc.record(1, "http://h", b"payload", None, False, "1970-01-01T00:00:00Z")
    assert warc.parse(good)["payload"] == b"payload"
    # Deliberately damaged for the test.
    for bad in (good[:-3], good.replace(b"payload", b"pAyload"), good.replace(b"WARC/1.1", b"WARC/9.9")):
        with pytest.raises(ValueError):
            warc.parse(bad)


def test_captures_are_judged_at_fetch_time(spark):
    day = lambda d: datetime(2024, 1, d)
    entries = spark.createDataFrame(
        [("bad.com", True, day(5)), ("BAD.com", False, day(10)), ("ok.org/ads", True, day(1)), ("bad.com", True, day(20)),
         (None, True, day(1)), ("x.net", True, None)], "pattern string, listed boolean, since timestamp")
    captures = [("http://www.bad.com/a", day(4), None), ("http://www.Bad.com/a", day(5), "bad.com"), ("https://bad.com", day(10), None),
                ("//u@bad.com:80?q", day(25), "bad.com"), ("http://ok.org/ads/1?x", day(2), "ok.org/ads"), ("http://ok.org/adsense", day(2), None),
                ("http://notbad.com/", day(6), None), (None, day(6), None), ("http://bad.com/", None, None), ("nonsense", day(6), None)]
    table = spark.createDataFrame([(i, u, t, "other") for i, (u, t, _) in enumerate([*captures, captures[1]])],
                                  "id int, url string, fetched_at timestamp, pattern string")
    got = {r.row.id: (r.blocked, r.pattern) for r in url_filters.check_captures(table, entries).collect()}
    assert got == {i: (p is not None, p) for i, (_, _, p) in enumerate([*captures, captures[1]])}
    assert not url_filters.check_captures(table, entries.limit(0)).where("blocked").count()


@pytest.mark.parametrize("top_level", [(), ("com", "museum")])
def test_captures_match_what_a_search_of_the_whole_list_finds(spark, top_level):
    rng = random.Random(len(top_level))
    names = ["a.com", "b.a.com", "c.org", "a.com/x", "c.org/x/y", "localhost", *top_level]
    entries = [(rng.choice(names), rng.random() < 0.7, datetime(2024, 1, rng.randint(1, 28))) for _ in range(60)]
    captures = [(i, "http://" + rng.choice(["a.com", "b.a.com", "d.b.a.com", "C.org", "e.museum", "localhost", "f.net"])
                 + rng.choice(["", "/x", "/x/y/z", "/xy"]), datetime(2024, 1, rng.randint(1, 31))) for i in range(300)]

    def longest(url, at):
        host, _, path = url.removeprefix("http://").lower().partition("/")
        found = []
        for name in names:
            domain, _, start = name.partition("/")
            under = (path + "/").startswith(start + "/") and host == domain if start else ("." + host).endswith("." + domain)
            dated = [(since, listed) for pattern, listed, since in entries if pattern == name and since <= at]
            if under and dated and max(dated)[1]:
                found.append(name)
        return max(found, key=len, default=None)

    tables = (spark.createDataFrame(captures, "id int, url string, fetched_at timestamp"),
              spark.createDataFrame(entries, "pattern string, listed boolean, since timestamp"))
    got = {r.row.id: r.pattern for r in url_filters.check_captures(*tables).collect()}
    assert got == {i: longest(url, at) for i, url, at in captures}
