"""Groups of customers, products ordered together and fields of order documents on small made-up rows."""

import datetime as dt
import itertools
import math
import os
from collections import Counter, defaultdict

import pytest

from orderlens import jobs
from orderlens.operators import baskets, customer_groups, document_fields
from orderlens.schema import RAW_SCHEMA

NOON = dt.datetime(2018, 3, 25, 12, 0)
DOCUMENTS = "doc_id long, received_at timestamp_ntz, source string, body string"
CUSTOMERS = "customer_id long, days_since_order int, n_orders long, total_sales double"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def order_rows(spark, products_of):
    values = [{"order_item_id": 1, "order_id": o, "product_id": p, "updated_at": NOON, "ingested_at": NOON} for o, ps in products_of for p in ps]
    return spark.createDataFrame([tuple(v.get(f.name) for f in RAW_SCHEMA) for v in values], RAW_SCHEMA)


def test_pairs_count_once_per_order(spark):
    found = baskets.products_ordered_together(order_rows(spark, [(1, [7, 3, 7]), (1, [3]), (2, [3, 7, 9]), (3, [3]), (4, [5, 5])]))
    assert rows(found) == [(3, 7, 2, 3, 2, 2 * 4 / (3 * 2)), (3, 9, 1, 3, 1, 4 / 3), (7, 9, 1, 2, 1, 4 / 2)]
    assert rows(baskets.products_ordered_together(order_rows(spark, []))) == []


def test_an_order_of_many_products_yields_all_pairs(spark):
    orders = {1: range(300), 2: range(250, 320)}
    expected = Counter(pair for ps in orders.values() for pair in itertools.combinations(ps, 2))
    found = baskets.products_ordered_together(order_rows(spark, orders.items()))
    assert {(r.product_a, r.product_b): r.n_orders for r in found.collect()} == expected


def test_field_types_are_those_of_the_json_text(spark):
    bodies = [
        ("web", r'{"n": 4, "t": "4", "b": false, "o": {"n": "x", "n": 1}, "a": ["{"], "z": null, "": "", "café": -1.5e3, "N ": true}'),
        ("web", '{"t": "{", "n": "true", "café": 1e999, "q": "a\\"b\\\\"}'),
        ("web", '{"d": 1, "e": "x", "d": 1}'), ("web", '{"d": 2}'),
        ("api", '{"n": 4} {"n": 4}'), ("api", '["n"]'), ("api", ""), ("api", None), ("api", '{"n": 4, "t": "4'), ("api", "{}"),
        ("api", '{"long": "' + r"\n\"" * 200_000 + '"}')]
    docs = spark.createDataFrame([(i, NOON + dt.timedelta(hours=i), *b) for i, b in enumerate(bodies)], DOCUMENTS)
    at = lambda i: NOON + dt.timedelta(hours=i)
    once = lambda name, kind, i: ("web", name, kind, 1, at(i), at(i))
    assert rows(document_fields.document_field_profile(docs)) == sorted([
        once("n", "number", 0), once("n", "string", 1), ("web", "t", "string", 2, at(0), at(1)), once("b", "boolean", 0), once("o", "object", 0),
        once("a", "array", 0), once("z", "null", 0), once("", "string", 0), ("web", "café", "number", 2, at(0), at(1)), once("N ", "boolean", 0),
        once("q", "string", 1), once("e", "string", 2), ("web", "d", "number", 2, at(2), at(3)), ("api", "long", "string", 1, at(10), at(10))], key=repr)


def spread(points):
    """Sum of squared distances to the mean."""
    means = [math.fsum(c) / len(points) for c in zip(*points)]
    return math.fsum((x - m) ** 2 for p in points for x, m in zip(p, means))


def scaled(found):
    columns = []
    for m in customer_groups.MEASURES:
        logs = [math.log1p(max(r[m], 0)) for r in found]
        mean = math.fsum(logs) / len(logs)
        std = math.sqrt(math.fsum((x - mean) ** 2 for x in logs) / len(logs))
        columns.append([(x - mean) / (std or 1) for x in logs])
    return list(zip(*columns))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_customers_of_a_group_are_alike(spark, data_dir, folder):
    found = jobs.customer_order_groups(spark, os.path.join(data_dir, folder)).collect()
    points, groups, same = scaled(found), defaultdict(list), defaultdict(set)
    for r, p in zip(found, points):
        groups[r.customer_group].append(p)
        same[r.days_since_order, r.n_orders, r.total_sales].add(r.customer_group)
    assert set(groups) == {1, 2, 3, 4, 5}
    assert sum(map(spread, groups.values())) <= 0.4 * spread(points)
    assert all(len(g) == 1 for g in same.values())


def test_row_order_does_not_change_the_groups(spark):
    customers = [(i, i * i % 97, 1 + i % 7, float(i * 37 % 1001)) for i in range(500)]
    group = lambda made: rows(customer_groups.customer_order_groups(spark.createDataFrame(made, CUSTOMERS).repartition(3)))
    assert group(customers) == group(customers[::-1])


def test_few_equal_or_no_customers(spark):
    made = spark.createDataFrame([(1, 0, 1, -5.0), (2, 0, 1, 0.0), (3, 0, 1, 0.0)], CUSTOMERS)
    assert len({r.customer_group for r in customer_groups.customer_order_groups(made).collect()}) == 1
    two = made.union(spark.createDataFrame([(4, 90, 1, 0.0)], CUSTOMERS))
    group = {r.customer_id: r.customer_group for r in customer_groups.customer_order_groups(two).collect()}
    assert group[1] == group[2] == group[3] != group[4]
    none = customer_groups.customer_order_groups(made.limit(0))
    assert rows(none) == [] and none.columns[-1] == "customer_group"
