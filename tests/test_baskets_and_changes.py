"""Bundles, category sequences, payment delays, order changes, purges and matched reviews against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tradewind.operators.graph import connected_groups
from tradewind.plans import baskets, changes, jobs
from tradewind.plans import warehouse as wh_mod
from tradewind.plans.warehouse import Warehouse
from tradewind.session import run_folder
from tradewind.sources.raw import read_raw
from tradewind.streaming import reviews


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def groups_of(links):
    """Smallest member of each value's group."""
    group = {v: v for link in links for v in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


def test_connected_groups(spark):
    chain = [(f"n{i:03}", f"n{i + 1:03}") for i in range(60)]
    links = [*reversed(chain), ("x", "y"), ("z", "y"), ("x", "y"), ("y", "x"), ("alone", "alone")]
    found = connected_groups(spark.createDataFrame(links, "node string, other string")).collect()
    assert len(found) == 61 + 3
    assert dict(map(tuple, found)) == groups_of(links[:-1])
    assert connected_groups(spark.createDataFrame([], "node string, other string")).isEmpty()


def test_product_bundles(spark, odd):
    items = Warehouse(spark, odd).table("fact_order_items").select("order_id", "product_id")
    # Made-up orders: a-b and b-c are bought twice, c-d once, and e twice in one order.
    made = [("1", "a"), ("1", "b"), ("1", "b"), ("2", "a"), ("2", "b"), ("2", "c"), ("3", "b"), ("3", "c"), ("4", "c"), ("4", "d"), ("5", "e"), ("5", "e"), ("6", None)]
    items = items.unionAll(spark.createDataFrame(made, items.schema))
    orders = defaultdict(set)
    for order, product in items.collect():
        if product is not None:
            orders[order].add(product)
    pairs = Counter(p for products in orders.values() for p in combinations(sorted(products), 2))
    group = groups_of([p for p, n in pairs.items() if n >= 2])
    used = Counter(g for products in orders.values() for g, n in Counter(group[p] for p in products if p in group).items() if n > 1)
    sizes = Counter(group.values())
    found = [tuple(r) for r in baskets.product_bundles(items).collect()]
    assert sorted(found) == sorted((p, g, sizes[g], used[g]) for p, g in group.items())
    assert group["c"] == "a" and "d" not in group and "e" not in group


def follows(steps, sequence):
    at = 0
    for step in steps:
        if at < len(sequence) and sequence[at] in step:
            at += 1
    return at == len(sequence)


def test_category_sequences(spark):
    # Made-up people; each letter is a category, each word what was bought at one time.
    people = {"p": "a b a c", "q": "ab b c", "r": "a c", "s": "abc", "t": "c b a a"}
    orders, customers, items = [], [], []
    for person, history in people.items():
        for day, step in enumerate(history.split()):
            order = f"{person}{day}"
            orders.append((order, order, dt.datetime(2018, 1, 1 + day)))
            customers.append((order, person))
            items += [(order, category.upper()) for category in step]
    tables = (
        spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz"),
        spark.createDataFrame(customers, "customer_id string, customer_unique_id string"),
        spark.createDataFrame([*items, ("p0", "N")], "order_id string, product_id string"),
        spark.createDataFrame([("A", "a"), ("B", "b"), ("C", "c"), ("N", None)], "product_id string, category_name string"),
    )
    histories = [h.split() for h in people.values() if " " in h]
    wanted, layer = {}, [()]
    while layer:
        layer = [(*s, c) for s in layer for c in "abc" if sum(follows(h, (*s, c)) for h in histories) >= 2]
        wanted |= {s: sum(follows(h, s) for h in histories) for s in layer if len(s) > 1}
    found = baskets.category_purchase_sequences(*tables).collect()
    assert {tuple(r.categories): (r.people, float(r.people_pct)) for r in found} == {s: (n, n * 25.0) for s, n in wanted.items()}
    assert ("a", "b", "c") in wanted


def test_payment_approval_delay(spark):
    # Made-up events: an approval before the request, two declines, a second approval, a repeat, odd ids and times.
    events = [
        (1, " A ", 1, "Approved", "2018-01-01 00:00:00"), (2, "a", 1, "requested", "2018-01-02 00:00:00"),
        (3, "a", 1, "declined", "2018-01-02 00:00:05"), (3, "a", 1, "declined", "2018-01-02 00:00:05"),
        (4, "a", 1, "requested", "2018-01-02 00:00:06"), (5, "a", 1, "approved", "2018-01-02 00:01:00.9"),
        (6, "a", 1, "approved", "2018-01-03 00:00:00"), (7, "a", 1, "declined", "2018-01-03 00:00:00"),
        (8, "a", 2, "requested", "2018-01-02 00:00:00"), (9, "a", 2, "declined", "2018-01-09 00:00:00"),
        (10, "b", 1, "approved", "2018-01-02 00:00:00"), (11, None, 1, "requested", "2018-01-02 00:00:00"), (12, "c", 1, "requested", "junk"),
    ]
    folder = run_folder(spark, "events")
    spark.createDataFrame(events, "event_id bigint, order_id string, payment_sequential int, event_type string, event_time string").write.parquet(f"{folder}/payment_events.parquet")
    found = sorted(map(tuple, jobs.payment_approval_delay(spark, folder).collect()))
    day = dt.datetime(2018, 1, 2)
    assert found == [("a", 1, day, day + dt.timedelta(minutes=1, microseconds=900_000), 1, 60), ("a", 2, day, None, 1, None)]


def test_order_changes(spark, odd):
    feed, loaded = read_raw(spark, odd, "order_changes"), Warehouse(spark, odd).table("fact_orders")
    checked = changes.checked_changes(feed).collect()
    wanted = {r.order_id: tuple(r) for r in loaded.collect()}
    for row in sorted((r for r in checked if r.reason is None), key=lambda r: (r.changed_at, r.change_id)):
        wanted.pop(row.order_id, None)
        if row.operation == "upsert":
            wanted[row.order_id] = tuple(row)[3:-1]
    assert any(r.reason for r in checked)
    out = run_folder(spark, "changed")
    wh_mod.load_warehouse(spark, odd, out, tables=("fact_orders",))
    # Later changes first: those that arrive afterwards are older.
    for part in ("changed_at >= '2018-09'", "changed_at < '2018-09' or changed_at is null", "true"):
        found = changes.apply_order_changes(spark, feed.where(part), out)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(wanted.values(), key=repr)


def test_matched_reviews(spark, odd):
    orders, scores = read_raw(spark, odd, "shop_orders"), read_raw(spark, odd, "order_reviews")
    folders = [run_folder(spark, "arriving") for _ in range(2)]
    out = run_folder(spark, "matched")
    # All reviews come before the last orders, and the stream stops in between.
    for part in (0, 1):
        orders.where(f"crc32(coalesce(order_id, '')) % 2 = {part}").coalesce(2).write.mode("append").parquet(folders[0])
        if part == 0:
            scores.coalesce(2).write.parquet(folders[1])
        reviews.run_reviews_with_deliveries(spark, *folders, (orders.schema, scores.schema), out)
    found, wanted = reviews.reviews_with_deliveries_result(spark, out), reviews.matches(orders, scores)
    assert found.count() == wanted.distinct().count() > 0
    assert found.exceptAll(wanted).isEmpty()


def test_reviews_that_arrive_in_many_files_take_one_micro_batch(spark, odd):
    orders, scores = read_raw(spark, odd, "shop_orders"), read_raw(spark, odd, "order_reviews")
    folders, out = [run_folder(spark, "many-files") for _ in range(2)], run_folder(spark, "matched")
    for folder, rows in zip(folders, (orders, scores), strict=True):
        rows.repartition(5).write.parquet(folder)
    query = reviews.run_reviews_with_deliveries(spark, *folders, (orders.schema, scores.schema), out)
    assert query.lastProgress["batchId"] == 0
    found, wanted = reviews.reviews_with_deliveries_result(spark, out), reviews.matches(orders, scores)
    assert found.count() == wanted.count() > 0 and found.exceptAll(wanted).isEmpty()
