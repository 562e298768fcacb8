"""CSV round trips, warehouse loads and resumes, streaming restarts and plan shapes."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tradewind.plans import jobs, reports
from tradewind.plans import warehouse as wh_mod
from tradewind.plans.warehouse import Warehouse
from tradewind.session import run_folder
from tradewind.sources.files import csv_scan, csv_sink
from tradewind.streaming import orders as streaming


def test_csv_round_trip_keeps_awkward_text(spark):
    values = [
        ("a, b", ' say "hi" ', "line\nbreak\r\nend", "back\\slash", ""),
        (None, "  ", "ünï 😀", "x", None),
    ]
    df = spark.createDataFrame(values, "a string, b string, c string, d string, e string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    csv_sink(df, path)
    back = csv_scan(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_clean_all_sources_reports_each_cleaner(spark, sf_small):
    got = {r.source: (r.status, r.rows) for r in jobs.clean_all_sources(spark, sf_small).collect()}
    assert len(got) == 9
    assert all(status == "cleaned" and rows > 0 for status, rows in got.values())


def test_missing_source_is_skipped(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="raw-")
    for name in ("shop_orders", "shoppers"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    got = {r.source: r.status for r in jobs.clean_all_sources(spark, folder).collect()}
    assert got["clean_orders"] == "cleaned" and got["clean_customers"] == "cleaned"
    assert got["clean_sellers"] == "missing"


def test_resume_gives_same_tables_as_one_load(spark, sf_small):
    full_dir = tempfile.mkdtemp(prefix="wh-full-")
    full = {r.table_name: tuple(r) for r in wh_mod.load_warehouse(spark, sf_small, full_dir).collect()}
    assert set(full) == set(wh_mod.LOAD_ORDER) and all(v[1] == "loaded" for v in full.values())

    part_dir = tempfile.mkdtemp(prefix="wh-part-")
    wh_mod.load_warehouse(spark, sf_small, part_dir, tables=wh_mod.LOAD_ORDER[:3])
    # Files of a write that stopped before its commit are never read.
    Warehouse(spark, sf_small).load("competitor_listings").loaded.limit(3).write.parquet(
        f"{part_dir}/competitor_listings/stopped"
    )
    resumed = {r.table_name: tuple(r) for r in wh_mod.resume_warehouse_load(spark, sf_small, part_dir).collect()}
    assert resumed == full
    for table in wh_mod.LOAD_ORDER:
        a = wh_mod.stored_table(spark, full_dir, table)
        b = wh_mod.stored_table(spark, part_dir, table)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    again = {r.table_name: tuple(r) for r in wh_mod.resume_warehouse_load(spark, sf_small, part_dir).collect()}
    assert again == full


def test_streaming_counts_survive_restart(spark, sf_small):
    base = tempfile.mkdtemp(prefix="stream-")
    landing = f"{base}/landing"
    raw = spark.read.parquet(f"{sf_small}/shop_orders.parquet")
    raw.repartition(4).write.parquet(landing)
    out = f"{base}/out"
    streaming.run_orders_by_hour(spark, landing, out)
    # More rows arrive (including repeats) while the job is stopped.
    raw.limit(50).write.mode("append").parquet(landing)
    streaming.run_orders_by_hour(spark, landing, out)
    got = {r.hour_of_day: r.total_orders for r in streaming.orders_by_hour_result(spark, out).collect()}
    expected = {
        r.hour_of_day: r.total_orders
        for r in streaming.orders_by_hour_counts(raw).collect()
    }
    assert got == expected


def test_streaming_ingest_matches_batch_upsert(spark, sf_small):
    base = tempfile.mkdtemp(prefix="ingest-")
    landing = f"{base}/landing"
    raw = spark.read.parquet(f"{sf_small}/shop_orders.parquet")
    raw.repartition(3).write.parquet(landing)
    streaming.run_order_ingest(spark, landing, f"{base}/out")
    streaming.run_order_ingest(spark, landing, f"{base}/out")
    current, _ = streaming.order_ingest_result(spark, f"{base}/out")
    batch = jobs.upsert_orders(spark, sf_small)
    assert current.exceptAll(batch).count() == 0 and batch.exceptAll(current).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf_small):
    w = Warehouse(spark, sf_small)
    for df in reports.standard_reports(w.table("fact_orders"), w.table("dim_customers"), w.table("fact_payments")).values():
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_funnel_scans_orders_once(spark, sf_small):
    df = reports.order_funnel(Warehouse(spark, sf_small).table("fact_orders"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("shop_orders.parquet") == 1


def test_category_lookup_is_broadcast(spark, sf_small):
    df = Warehouse(spark, sf_small).cleaned("clean_products")
    df.collect()
    assert "Broadcast" in df._jdf.queryExecution().executedPlan().toString()


def test_order_ids_are_normalised_in_fact_orders(spark, sf_small):
    orders = Warehouse(spark, sf_small).table("fact_orders")
    assert orders.where(F.col("order_id") != F.lower(F.trim("order_id"))).count() == 0
    assert orders.groupBy("order_id").count().where("count > 1").count() == 0


def test_compressed_csv_reads_back_the_same(spark):
    rows = [(1, 'a,"b"'), (2, "two\nlines"), (3, None), (4, ""), (5, " \\ ")]
    path = run_folder(spark, "compressed-csv")
    csv_sink(spark.createDataFrame(rows, "id int, text string"), path, compression="gzip")
    text = csv_scan(spark, path)
    assert all(f.endswith(".csv.gz") for f in spark.read.text(path).inputFiles())
    assert sorted((int(r.id), r.text) for r in text.collect()) == rows


def test_stored_tables_take_little_space(spark):
    """Ids in hexadecimal hold half a byte per character."""
    folder, out = run_folder(spark, "hex-exports"), run_folder(spark, "hex-warehouse")
    ids = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("seller_id"))
    ids.selectExpr("seller_id", "'1' seller_zip_code_prefix", "'x' seller_city", "'sp' seller_state").write.parquet(
        f"{folder}/merchants.parquet"
    )
    wh_mod.load_warehouse(spark, folder, out, tables=("dim_sellers",))
    files = [f.removeprefix("file:") for f in wh_mod.stored_table(spark, out, "dim_sellers").inputFiles()]
    assert sum(os.path.getsize(f) for f in files) < 20_000 * 24
