"""Absent and damaged sources, conflicting keys, CSV exports, stored reports and co-purchases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradewind.operators import integrity, merge, ranking
from tradewind.operators.conform import WAREHOUSE, load_table
from tradewind.plans import jobs, sales
from tradewind.plans import warehouse as wh_mod
from tradewind.session import run_folder
from tradewind.sources.files import csv_scan, csv_sink
from tradewind.sources.raw import read_raw
from tradewind.streaming import orders as streaming


def test_report_on_a_missing_folder_fails(spark):
    with pytest.raises(FileNotFoundError):
        jobs.order_funnel(spark, run_folder(spark, "absent"))


def test_failed_table_is_loaded_after_repair(spark, sf_small):
    raw, out = run_folder(spark, "damaged"), run_folder(spark, "reloaded")
    # Text in place of a Parquet file, made up to be unreadable.
    spark.createDataFrame([("damaged",)], "value string").write.text(f"{raw}/merchants.parquet")
    read_raw(spark, sf_small, "geo_points").write.parquet(f"{raw}/geo_points.parquet")
    tables = ("dim_sellers", "dim_geo")
    status = {r.table_name: r.status for r in wh_mod.load_warehouse(spark, raw, out, tables).collect()}
    assert status == {"dim_sellers": "failed", "dim_geo": "loaded"}
    with pytest.raises(RuntimeError):
        wh_mod.Warehouse(spark, raw, stored_dir=out).table("dim_sellers")
    kept = wh_mod.manifest_entry(spark, out, "dim_geo")
    status = {r.table_name: r.status for r in wh_mod.load_warehouse(spark, sf_small, out, tables).collect()}
    assert status == {"dim_sellers": "loaded", "dim_geo": "loaded"}
    assert wh_mod.manifest_entry(spark, out, "dim_geo") == kept


def test_invalid_row_also_blocks_its_key(spark):
    lines = spark.createDataFrame(
        [("a", 1, "p", "s", None, 5.0, 1.0), ("a", 1, "p", "s", None, 1.5e9, 1.0), ("b", 1, "p", "s", None, 5.0, 1.0)] * 2,
        "order_id string, order_item_id int, product_id string, seller_id string, shipping_limit_date string, "
        "price double, freight_value double",
    )
    found = load_table(lines, WAREHOUSE["fact_order_items"])
    assert [r.order_id for r in found.loaded.collect()] == ["b"]
    assert sorted(r.order_id for r in found.quarantined.collect()) == ["a"] * 4


def test_csv_exports_give_the_same_orders(spark, sf_small):
    folder = run_folder(spark, "csv-exports")
    for name in ("shop_orders", "order_lines", "products", "category_names"):
        csv_sink(read_raw(spark, sf_small, name), f"{folder}/{name}.csv")
    for cleaner in ("clean_orders", "clean_order_items", "clean_products"):
        a, b = (wh_mod.Warehouse(spark, d).cleaned(cleaner) for d in (sf_small, folder))
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty(), cleaner


def test_csv_keeps_microseconds(spark):
    path = run_folder(spark, "microseconds")
    times = spark.sql("select timestamp_ntz'2018-01-02 10:00:00.123456' t")
    csv_sink(times, path)
    assert csv_scan(spark, path, times.schema).collect() == times.collect()


def test_stored_report_reads_one_column(spark, sf_small):
    out = run_folder(spark, "stored-report")
    wh_mod.load_warehouse(spark, sf_small, out, ("fact_orders",))
    stored = jobs.peak_purchase_hours(spark, sf_small, warehouse_dir=out)
    assert stored.collect() == jobs.peak_purchase_hours(spark, sf_small).collect()
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_purchase_timestamp:timestamp_ntz>" in plan


def test_co_purchases_of_large_baskets(spark):
    products = spark.range(25).selectExpr("format_string('p%02d', id) product_id")
    items = spark.range(5).selectExpr("cast(id as string) order_id").crossJoin(products)
    items = items.unionAll(items.limit(3)).unionAll(spark.sql("select 'x', 'rare' union all select 'x', 'p00'"))
    found = sales.product_pair_co_purchase(items).collect()
    assert len(found) == 25 * 24 // 2
    first = found[0]
    assert tuple(first)[:5] == ("p00", "p01", 5, 6, 5)
    assert first.lift_ratio == pytest.approx(5 * 6 / (6 * 5))


def test_ranks_without_exchange_reuse(spark):
    values = spark.range(200_000).select((F.xxhash64("id") % 150_000).alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = ranking.rank_lookup(values, "v", "r").agg(F.count("*"), F.countDistinct("r")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert ranks[0] == ranks[1] == values.distinct().count()


@pytest.mark.parametrize("pairs", [[("c1", "c2")], [("c1", "x"), ("c1", "y")], [("c1", "x"), ("c2", "x")]])
def test_id_maps_that_merge_customers_are_refused(spark, pairs):
    customers = spark.createDataFrame([("c1",), ("c2",)], "customer_id string")
    id_map = spark.createDataFrame(pairs, "old_id string, new_id string")
    with pytest.raises(ValueError):
        integrity.cascade_update(id_map, customers, customers)


ORDER_ROW = "order_id string, customer_id string, order_status string, order_purchase_timestamp string, " + (
    "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
    "order_estimated_delivery_date string"
)


def _arrive(spark, folder, rows):
    """Add order rows made up for the test to a landing folder, as one file."""
    filled = [(*row, *[None] * (8 - len(row))) for row in rows]
    spark.createDataFrame(filled, ORDER_ROW).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_in_steps_equals_one_merge(spark):
    base = run_folder(spark, "ingest-test")
    batches = [
        [("A1 ", "c1", " N/A ", "2020-01-01 10:00:00"), (None, "c9", "lost", None), ("b2", "c2", "x", None)],
        [("a1", "c1", "shipped", "2020-01-01 10:00:00", "2020-01-01 11:00:00"), ("b2", "c2", "y", None)],
        [("c3", "c3", "n/a", None), (None, "c9", "lost", None)],
    ]
    for rows in batches:
        _arrive(spark, f"{base}/landing", rows)
        streaming.run_order_ingest(spark, f"{base}/landing", f"{base}/out", buckets=4)
    current, quarantined = streaming.order_ingest_result(spark, f"{base}/out")
    assert {(r.order_id, r.order_status) for r in current.collect()} == {("a1", "shipped"), ("c3", "n/a")}
    assert sorted((r.order_id or "", r.order_status) for r in quarantined.collect()) == [("", "lost"), ("b2", "x"), ("b2", "y")]
    at_once = merge.merge_orders(merge.order_states(spark.read.parquet(f"{base}/landing")))
    for stepwise, whole in zip((current, quarantined), merge.split_merged(at_once), strict=True):
        assert stepwise.exceptAll(whole.select(stepwise.columns)).count() == 0 and stepwise.count() == whole.count()


def test_orders_after_their_day_closed_are_not_counted(spark):
    base = run_folder(spark, "late-test")
    batches = [
        [("a", "c", "x", "2020-01-01 10:00:00"), ("a", "c", "y", "2020-01-01 10:00:00"), ("b", "c", "x", "2020-01-09 10:00:00")],
        [("late", "c", "x", "2020-01-01 12:00:00"), ("a", "c", "z", "2020-01-01 10:00:00"), ("d", "c", "x", "2020-01-08 01:00:00")],
    ]
    for rows in batches:
        _arrive(spark, f"{base}/landing", rows)
        streaming.run_late_order_counts(spark, f"{base}/landing", f"{base}/out")
    days = streaming.late_order_counts_result(spark, f"{base}/landing", f"{base}/out").collect()
    assert sorted((r.purchase_date.day, r.orders, r.closed, r.late_orders) for r in days) == [
        (1, 1, True, 1), (8, 1, False, 0), (9, 1, False, 0)
    ]


def test_an_arrival_of_several_files_is_counted_whole(spark):
    base = run_folder(spark, "late-files-test")
    # The second file of the first arrival would come too late if its first file were taken alone.
    for day in ("2020-02-09", "2020-01-01", "2020-02-10", "2020-02-11"):
        _arrive(spark, f"{base}/landing", [(day, "c", "x", f"{day} 10:00:00")])
    query = streaming.run_late_order_counts(spark, f"{base}/landing", f"{base}/out", files_per_batch=2)
    days = streaming.late_order_counts_result(spark, f"{base}/landing", f"{base}/out").collect()
    assert [r.late_orders for r in days] == [0, 0, 0, 0]
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 2


def test_tables_without_a_key_are_parsed_once(spark):
    base = run_folder(spark, "points")
    # Points made up for the test: one repeats, one lies beyond what the table's column holds.
    made = [("1", 2.5, 1.0, "a", "sp"), ("1", 2.5, 1.0, "a", "sp"), (None, None, None, None, None), ("2", 1e9, 1.0, "b", "sp")]
    columns = "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
    raw = spark.createDataFrame(made, columns + "geolocation_city string, geolocation_state string")
    parsed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    for name, rows, loaded, held in (("all", raw, 3, 1), ("none", raw.limit(0), 0, 0), ("good", raw.limit(3), 3, 0)):
        source, before = wh_mod.Warehouse(spark, base), parsed.value
        source._raw["geo_points"] = rows.mapInArrow(count, rows.schema)
        written = wh_mod.write_load(source, "dim_geo", f"{base}/{name}")
        assert parsed.value - before == loaded + held
        assert wh_mod.stored_rows(spark, written).columns == WAREHOUSE["dim_geo"].column_names
        assert wh_mod.stored_rows(spark, written).count() == loaded
        quarantined = wh_mod.stored_rows(spark, written, "quarantine_paths").collect()
        assert [r.reason for r in quarantined] == ["invalid value: geolocation_lat"] * held
