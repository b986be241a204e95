"""Order documents, quarantine, current items, dedupe and the document merge,
checked against brute-force versions computed row by row in Python."""

import datetime as dt

from orderlens.operators.current import current_order_items, dedupe_rows, merge_documents
from orderlens.schema import ORDER_LINE_NAMES
from orderlens.sources.documents import parse_order_documents, quarantined_documents
from orderlens.sources.records import normalize_order_records, read_order_records
from tests import fixture

# Made-up document bodies for the tests, including broken and non-object ones.
BODIES = [
    '{"Order Item Id": 1, "Order Country": "Avalon", "Days for shipping (real)": "4",'
    ' "Product Price": "12.5", "order date (DateOrders)": "1/2/2018 3:04", "Order Notes": "call first"}',
    '{"Order Item Id": "2", "Order Country": "\\u00c9lesh", "Days for shipping (real)": "soon",'
    ' "Order Item Discount Rate": 0.05}',
    '  {"Order Item Id": 3, "Order Status": null}',
    '[{"Order Item Id": 4}]',
    'null',
    '',
    '   ',
    None,
    '{"Order Item Id": 5, "Order',
    '"just text"',
    '17',
]


def _docs(spark):
    t = dt.datetime(2018, 7, 1)
    rows = [(100 + i, t + dt.timedelta(hours=i), "api", b) for i, b in enumerate(BODIES)]
    return spark.createDataFrame(rows, "doc_id bigint, received_at timestamp_ntz, source string, body string")


def test_parse_and_quarantine_partition_documents(spark):
    docs = _docs(spark)
    parsed = {r.doc_id: r for r in parse_order_documents(docs).collect()}
    bad = {r.doc_id: r for r in quarantined_documents(docs).collect()}
    assert set(parsed) == {100, 101, 102}
    assert set(bad) == set(range(103, 111))
    assert bad[107].body is None and bad[105].body == ""
    first = parsed[100]
    assert (first.order_item_id, first.order_country, first.days_real, first.price) == (1, "Avalon", 4, 12.5)
    assert first.order_ts == dt.datetime(2018, 1, 2, 3, 4)
    second = parsed[101]
    assert (second.order_item_id, second.order_country, second.days_real, second.discount_rate) == (
        2, "Élesh", None, 0.05)
    assert parsed[102].status is None and parsed[102].order_id is None


def _brute_current(rows):
    best = {}
    for r in rows:
        k = r["order_item_id"]
        if k not in best or r["updated_at"] > best[k]["updated_at"]:
            best[k] = r
    return best


def test_current_items_and_laws(spark, sf001):
    raw = read_order_records(spark, f"{sf001}/order_records.parquet")
    ol = normalize_order_records(raw)
    cur = current_order_items(ol)
    want = _brute_current([r.asDict() for r in ol.collect()])
    got = {r.order_item_id: r.asDict() for r in cur.collect()}
    assert got == want
    again = current_order_items(cur.unionByName(ol.sample(fraction=0.3, seed=7)))
    assert again.exceptAll(cur).count() == 0 and cur.exceptAll(again).count() == 0


def test_dedupe_rows(spark, sf001):
    raw = read_order_records(spark, f"{sf001}/order_records.parquet")
    rows = raw.collect()
    got = dedupe_rows(raw).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(set(map(tuple, rows)), key=repr)


def test_merge_documents_brute_force(spark):
    ol = normalize_order_records(fixture.order_records(spark))
    current = current_order_items(ol)
    t = fixture.T0
    # Made-up documents: one older than the stored item (ignored), two for item 2
    # (the later wins), one tie on time (larger doc_id wins), one new item.
    bodies = [
        (900, t - dt.timedelta(days=1), '{"Order Item Id": 1, "Order Status": "CLOSED"}'),
        (901, t + dt.timedelta(days=1), '{"Order Item Id": 2, "Order Status": "CLOSED"}'),
        (902, t + dt.timedelta(days=2), '{"Order Item Id": 2, "Order Status": "CANCELED"}'),
        (903, t + dt.timedelta(days=3), '{"Order Item Id": 3, "Order Status": "A"}'),
        (904, t + dt.timedelta(days=3), '{"Order Item Id": 3, "Order Status": "B"}'),
        (905, t + dt.timedelta(days=1), '{"Order Item Id": 77, "Order Country": "Brill"}'),
        (906, t + dt.timedelta(days=9), '{"Order Country": "no item id"}'),
        (907, t + dt.timedelta(days=9), '[1, 2]'),
    ]
    docs = spark.createDataFrame([(d, r, "web", b) for d, r, b in bodies],
                                 "doc_id bigint, received_at timestamp_ntz, source string, body string")
    merged = {r.order_item_id: r for r in merge_documents(current, docs).collect()}
    assert set(merged) == set(range(1, 11)) | {77}
    assert merged[1].status == "COMPLETE"
    assert merged[2].status == "CANCELED" and merged[2].updated_at == t + dt.timedelta(days=2)
    assert merged[2].ingested_at == merged[2].updated_at and merged[2].order_country is None
    assert merged[3].status == "B"
    assert merged[77].order_country == "Brill" and merged[77].days_real is None
    assert merged[4].status == "COMPLETE"
    twice = merge_documents(merge_documents(current, docs), docs)
    assert twice.select(*ORDER_LINE_NAMES).exceptAll(merge_documents(current, docs)).count() == 0
