"""Key checks, cascades, upserts and whole-table ranks against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradewind.operators import integrity, merge
from tradewind.operators.conform import WAREHOUSE
from tradewind.operators.ranking import global_rank, top_k_per_group
from tradewind.plans import quality

ORDERS_DDL = WAREHOUSE["fact_orders"].ddl()


def _order(oid, cid, status="delivered", approved=None, carrier=None, delivered=None):
    p = dt.datetime(2020, 1, 1, 9)
    return (oid, cid, status, p, approved, carrier, delivered, None, None, 0)


def test_primary_key_and_not_null(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", "x"), ("o1", "c1", "x"), (" O2", "c2", "y"), ("o2 ", "c2", "y"), (None, "c3", "z")],
        "order_id string, customer_id string, order_status string",
    )
    got = sorted(
        (r.table_name, r.key_value or "", r.occurrences)
        for r in quality.primary_key_violations({"clean_orders": orders}).collect()
    )
    assert got == [("fact_orders", "", 1), ("fact_orders", "o1", 2), ("fact_orders", "o2", 2)]
    customers = spark.createDataFrame(
        [(" C1 ", None), ("c2", "u2"), ("c3", "NaN"), ("c4", " nan ")], "customer_id string, customer_unique_id string"
    )
    assert sorted(r.customer_id for r in integrity.not_null_violations(customers).collect()) == ["c1", "c3", "c4"]


def test_foreign_key_orphans_skip_null_references(spark):
    orders = spark.createDataFrame([_order("o1", "c1")], ORDERS_DDL)
    payments = spark.createDataFrame([("o1",), ("o9",), ("o9",), (None,)], "order_id string")
    got = [tuple(r) for r in integrity.foreign_key_orphans("fact_payments", payments, "order_id", orders, "order_id").collect()]
    assert got == [("fact_payments", "order_id", "o9", 2)]


def test_cascade_delete_and_refusal(spark):
    customers = spark.createDataFrame([("c1", "u1"), ("c6", "u4")], "customer_id string, customer_unique_id string")
    orders = spark.createDataFrame([_order("o1", "c1"), _order("o6", "c6")], ORDERS_DDL)
    children = {"fact_payments": spark.createDataFrame([("o1",)], "order_id string")}
    requested = spark.createDataFrame([("c1",), ("c6",)], "customer_id string")
    outcomes, left_customers, left_orders = integrity.cascade_delete(requested, customers, orders, children)
    assert sorted(tuple(r) for r in outcomes.collect()) == [("c1", "refused", 0), ("c6", "deleted", 1)]
    assert [r.customer_id for r in left_customers.collect()] == ["c1"]
    assert [r.order_id for r in left_orders.collect()] == ["o1"]
    blocked = integrity.restrict_violations(orders.where("customer_id = 'c1'"), children)
    assert [tuple(r) for r in blocked.collect()] == [("fact_payments", "o1", 1)]


def test_cascade_update(spark):
    customers = spark.createDataFrame([("c1", "u1"), ("c2", "u2")], "customer_id string, customer_unique_id string")
    orders = spark.createDataFrame([_order("o1", "c1"), _order("o2", "c2")], ORDERS_DDL)
    id_map = spark.createDataFrame([("c1", "c9")], "old_id string, new_id string")
    new_customers, new_orders = integrity.cascade_update(id_map, customers, orders)
    assert sorted(r.customer_id for r in new_customers.collect()) == ["c2", "c9"]
    assert sorted((r.order_id, r.customer_id) for r in new_orders.collect()) == [("o1", "c9"), ("o2", "c2")]


def test_upsert_prefers_progress_and_is_order_free(spark):
    t = dt.datetime
    rows = [
        _order("o1", "c1", "created"),
        _order("o1", "c1", "approved", approved=t(2020, 1, 1, 10)),
        _order("o1", "c1", "delivered", approved=t(2020, 1, 1, 10), carrier=t(2020, 1, 2), delivered=t(2020, 1, 5)),
        _order("o2", "c2", "shipped", approved=t(2020, 1, 1, 10), carrier=t(2020, 1, 2)),
        _order("o2", "c2", "other", approved=t(2020, 1, 1, 10), carrier=t(2020, 1, 2)),
        _order("o3", "c3", "x", delivered=t(2020, 1, 3)),
        _order("o3", "c3", "y", delivered=t(2020, 1, 4)),
        _order("o3", "c3", "y", delivered=t(2020, 1, 4)),
    ]
    results = []
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        current, quarantined = merge.split_merged(merge.merge_orders(spark.createDataFrame(shuffled, ORDERS_DDL)))
        results.append(
            (
                sorted((r.order_id, r.order_status) for r in current.collect()),
                sorted((r.order_id, r.order_status) for r in quarantined.collect()),
            )
        )
    assert results[0] == results[1] == results[2]
    assert results[0] == ([("o1", "delivered"), ("o3", "y")], [("o2", "other"), ("o2", "shipped")])


def test_append_rejects_stored_keys(spark):
    stored = spark.createDataFrame([_order("o1", "c1")], ORDERS_DDL)
    batch = spark.createDataFrame([_order("o1", "c1", "changed"), _order("o2", "c2")], ORDERS_DDL)
    new_rows, rejected = merge.append_new_keys(stored, batch, ["order_id"])
    assert [r.order_id for r in new_rows.collect()] == ["o2"]
    assert [r.order_status for r in rejected.collect()] == ["changed"]


def test_global_rank_matches_sql_rank(spark):
    rnd = random.Random(3)
    # A hot value (a third of the rows), ties and nulls, made up for the test.
    values = [50] * 100 + [rnd.randint(0, 40) for _ in range(200)] + [None] * 7
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    for descending in (True, False):
        ours = global_rank(df, "v", "r", descending=descending, partitions=5)
        order = F.desc_nulls_last("v") if descending else F.asc_nulls_last("v")
        brute = df.withColumn("r", F.rank().over(Window.orderBy(order)))
        assert sorted(tuple(r) for r in ours.collect()) == sorted(tuple(r) for r in brute.collect())


def test_top_k_per_group_matches_window(spark):
    rnd = random.Random(5)
    rows = [(f"p{i}", "hot" if i % 3 else f"g{i % 7}", rnd.randint(0, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "pid string, grp string, items int")
    ours = top_k_per_group(df, ["grp"], F.desc("items"), 3, "rk", salt_of=F.col("pid"), salt_buckets=8)
    brute = df.withColumn("rk", F.rank().over(Window.partitionBy("grp").orderBy(F.desc("items")))).where("rk <= 3")
    assert sorted(tuple(r) for r in ours.collect()) == sorted(tuple(r) for r in brute.collect())
