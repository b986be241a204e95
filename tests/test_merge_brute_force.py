"""The document merge at scale 0.01 against a brute-force version in plain Python."""

import datetime as dt
import json
import re

from orderlens import jobs
from orderlens.schema import ORDER_LINE_COLUMNS, SOURCE_FIELDS

US = re.compile(r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}$")
ISO = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
KINDS = {n: type(t).__name__ for n, t, _ in ORDER_LINE_COLUMNS}


def parse_time(text):
    if not isinstance(text, str):
        return None
    for shape, fmt in ((US, "%m/%d/%Y %H:%M"), (ISO, "%Y-%m-%d %H:%M:%S")):
        if shape.match(text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def convert(name, value):
    if value is None:
        return None
    kind = KINDS[name]
    if name in ("order_ts", "ship_ts"):
        return parse_time(value if isinstance(value, str) else json.dumps(value))
    if kind == "StringType":
        return value if isinstance(value, str) else json.dumps(value)
    try:
        if kind in ("LongType", "IntegerType"):
            if isinstance(value, bool):
                return None
            if isinstance(value, int):
                return value
            if isinstance(value, float):
                return int(value) if value.is_integer() else None
            if isinstance(value, str) and re.fullmatch(r"\s*[+-]?\d+(\.\d*)?\s*", value):
                number = float(value)
                return int(number) if number.is_integer() else None
            return None
        return float(value)
    except (TypeError, ValueError):
        return None


def test_merge_matches_brute_force(spark, sf001, scratch):
    merged = {r.order_item_id: r.asDict() for r in
              jobs.merge_documents_into_current_items(spark, sf001, out_root=scratch).collect()}
    stored = {}
    for r in jobs.order_lines(spark, sf001).collect():
        d = r.asDict()
        k = d["order_item_id"]
        if k not in stored or d["updated_at"] > stored[k]["updated_at"]:
            stored[k] = d
    best = {}
    for doc in jobs.order_documents(spark, sf001).collect():
        try:
            body = json.loads(doc.body) if doc.body and doc.body.strip() else None
        except ValueError:
            body = None
        if not isinstance(body, dict):
            continue
        row = {name: convert(name, body.get(src)) for src, name in SOURCE_FIELDS}
        k = row["order_item_id"]
        if k is None:
            continue
        row["updated_at"] = row["ingested_at"] = doc.received_at
        key = (doc.received_at, doc.doc_id)
        if k not in best or key > best[k][0]:
            best[k] = (key, row)
    want = dict(stored)
    for k, (_, row) in best.items():
        if k not in stored or row["updated_at"] > stored[k]["updated_at"]:
            want[k] = row
    assert set(merged) == set(want)
    mismatched = [k for k in want if merged[k] != {c: want[k][c] for c in merged[k]}]
    assert not mismatched, [(merged[k], want[k]) for k in mismatched[:2]]
