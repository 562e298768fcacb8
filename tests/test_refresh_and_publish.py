"""A refreshed warehouse equals one full load; its tables are published with fixed types."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tradewind.operators.conform import LOAD_ORDER, WAREHOUSE
from tradewind.plans import jobs
from tradewind.plans import warehouse as wh_mod
from tradewind.session import run_folder
from tradewind.sources.raw import RAW_COLUMNS, read_raw


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def assert_same_warehouse(spark, first, second):
    for table in LOAD_ORDER:
        for quarantine in (False, True):
            a, b = (wh_mod.stored_table(spark, folder, table, quarantine) for folder in (first, second))
            assert same_rows(a, b), (table, quarantine)


def divide(spark, source, parts):
    """Exports in ``parts`` folders; copies and rows of one key land in any of them."""
    base = run_folder(spark, "divided")
    for name in RAW_COLUMNS:
        rows = read_raw(spark, source, name)
        part = F.pmod(F.hash(F.monotonically_increasing_id()), F.lit(parts))
        numbered = rows.withColumn("_part", part)
        for i in range(parts):
            chosen = rows if name == "category_names" else numbered.where(f"_part = {i}").drop("_part")
            chosen.write.parquet(f"{base}/{i}/{name}.parquet")
    return base


@pytest.mark.parametrize(("source", "parts"), [("odd", 2)])
def test_refreshes_equal_one_full_load(spark, data_dir, source, parts):
    source = os.path.join(data_dir, source)
    whole, out, base = run_folder(spark, "whole"), run_folder(spark, "refreshed"), divide(spark, source, parts)
    wanted = wh_mod.load_warehouse(spark, source, whole).collect()
    wh_mod.load_warehouse(spark, f"{base}/0", out)
    for i in range(1, parts):
        found = jobs.refresh_warehouse(spark, f"{base}/{i}", out, delivery=f"day {i}").collect()
    assert found == wanted
    assert_same_warehouse(spark, whole, out)
    # A delivery that was taken in already changes nothing.
    assert jobs.refresh_warehouse(spark, f"{base}/{i}", out, delivery=f"day {i}").collect() == wanted


def sellers(spark, rows):
    """A folder of seller exports only; the rows are made up."""
    path = run_folder(spark, "sellers")
    columns = "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"
    spark.createDataFrame(rows, columns).write.parquet(f"{path}/merchants.parquet")
    return path


def test_refresh_of_single_keys(spark):
    a, b, other_a, bad_b = ("a", "1", "x", "sp"), ("b", "2", "y", "sp"), ("a", "1", "z", "sp"), ("b", "2", "y", "toolong")
    out = run_folder(spark, "keys")
    wh_mod.load_warehouse(spark, sellers(spark, [a, a, b]), out)

    steps = [
        ([("c", "3", "w", "rj")], (["a", "b", "c"], [])),
        ([b], (["a", "b", "c"], [])),
        ([other_a], (["b", "c"], ["a", "a", "a"])),  # both copies that were stored as one row
        ([a], (["b", "c"], ["a"] * 4)),
        ([bad_b, (None, "1", "x", "sp")], (["c"], ["None", "a", "a", "a", "a", "b", "b", "b"])),
    ]
    for rows, (loaded, held) in steps:
        jobs.refresh_warehouse(spark, sellers(spark, rows), out)
        for quarantine, wanted in ((False, loaded), (True, held)):
            found = wh_mod.stored_table(spark, out, "dim_sellers", quarantine)
            assert sorted(str(r.seller_id) for r in found.collect()) == wanted


def test_published_tables(spark, sf_small):
    out = run_folder(spark, "published")
    first = jobs.publish_warehouse_catalogue(spark, sf_small, out).collect()
    again = jobs.publish_warehouse_catalogue(spark, sf_small, out).collect()
    assert first == again
    assert [(r.table_name, r.position, r.column_name, r.data_type) for r in first] == [
        (t, i, c.name, c.spark_type) for t in LOAD_ORDER for i, c in enumerate(WAREHOUSE[t].columns, 1)
    ]
    filled = {(r.table_name, r.column_name): r.filled for r in first}
    for table in LOAD_ORDER:
        stored = wh_mod.stored_table(spark, out, table)
        assert same_rows(spark.table(table), stored)
        for c in stored.columns:
            assert filled[table, c] == stored.where(F.col(c).isNotNull()).count()


def test_published_tables_without_values_or_rows(spark):
    spark.sql("DROP TABLE IF EXISTS dim_geo")
    spark.range(3).write.saveAsTable("dim_geo")  # a table of someone else
    folder = sellers(spark, [("a", None, None, None)])
    rows = {(r.table_name, r.column_name): r for r in jobs.publish_warehouse_catalogue(spark, folder).collect()}
    assert rows["dim_sellers", "seller_zip_code_prefix"][3:] == ("int", 0)
    assert rows["fact_orders", "delivery_days"][3:] == ("int", 0)
    assert spark.table("fact_orders").count() == 0
    kept = [t.name for t in spark.catalog.listTables() if t.name.startswith("dim_geo_before_")]
    assert [spark.table(t).count() for t in kept] == [3]
    for table in kept:
        spark.sql(f"DROP TABLE {table}")


def test_a_returning_quarantined_key_leaves_the_loaded_files_alone(spark):
    out = run_folder(spark, "kept-files")
    wh_mod.load_warehouse(spark, sellers(spark, [("a", "1", "x", "sp"), ("a", "1", "y", "sp"), ("b", "2", "y", "sp")]), out)
    before = wh_mod.manifest_entry(spark, out, "dim_sellers")["paths"]
    jobs.refresh_warehouse(spark, sellers(spark, [("a", "1", "x", "sp"), ("c", "3", "z", "sp")]), out)
    assert before[0] in wh_mod.manifest_entry(spark, out, "dim_sellers")["paths"]
    assert sorted(r[0] for r in wh_mod.stored_table(spark, out, "dim_sellers").collect()) == ["b", "c"]
    assert wh_mod.stored_table(spark, out, "dim_sellers", quarantine=True).count() == 3


def test_rows_of_single_keys_are_loaded_without_a_shuffle(spark):
    spec = WAREHOUSE["dim_sellers"]
    made = [("a", 1, "x", "sp", "", 1), ("a", 1, "y", "sp", "", 1), ("b", 2, "y", "sp", "", 1), (None, 2, "y", "sp", "no id", 1)]
    path = run_folder(spark, "flagged")
    spark.createDataFrame(made, f"{spec.ddl()}, _problems string, _copies bigint").write.parquet(path)
    rows = spark.read.parquet(path)
    shared = wh_mod._shared_keys(spark, spec, rows, [], run_folder(spark, "shared"))
    alone = wh_mod._by_hash(rows, spec, shared, "left_anti")
    assert shared.count() == 1 and {r.seller_id for r in alone.collect()} == {"b", None}
    assert "hashpartitioning" not in alone._jdf.queryExecution().toString()


def test_a_refresh_reads_stored_rows_for_their_keys_and_once_more_if_one_returns(spark, monkeypatch):
    out, read, stored_rows = run_folder(spark, "read-once"), spark.sparkContext.accumulator(0), wh_mod.stored_rows
    wh_mod.load_warehouse(spark, sellers(spark, [(f"s{i}", "1", "x", "sp") for i in range(50)]), out)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def counted(spark, entry, kind="paths"):
        rows = stored_rows(spark, entry, kind)
        return rows.mapInArrow(count, rows.schema) if kind == "paths" else rows

    monkeypatch.setattr(wh_mod, "stored_rows", counted)
    for row, passes, left in ((("new", "1", "x", "sp"), 1, 51), (("s0", "1", "other", "sp"), 2, 50)):
        entry, before = wh_mod.manifest_entry(spark, out, "dim_sellers"), read.value
        cleaned = wh_mod.Warehouse(spark, sellers(spark, [row])).cleaned("clean_sellers")
        new = wh_mod.flag_rows(wh_mod.conform(cleaned, WAREHOUSE["dim_sellers"]), WAREHOUSE["dim_sellers"])
        state = wh_mod._merge_keyed(spark, entry, new, "dim_sellers", wh_mod.fresh_paths(out, "dim_sellers")[0])
        assert read.value - before == passes * entry["rows"]
        assert stored_rows(spark, state).count() == left
        wh_mod.record_state(spark, out, "dim_sellers", {"status": "loaded", **state})


def test_orphans_are_counted_with_one_look_at_each_parent(spark, monkeypatch):
    out, read, stored_table = run_folder(spark, "orphans"), spark.sparkContext.accumulator(0), wh_mod.stored_table
    # Ids made up for the test. No product was loaded; one line misses its order, its product and its seller.
    ids = {
        "dim_sellers": [{"seller_id": "s"}],
        "dim_customers": [{"customer_id": "c"}],
        "fact_orders": [{"order_id": "a", "customer_id": "c"}, {"order_id": "b", "customer_id": "x"}, {"order_id": "d"}],
        "fact_order_items": [{"order_id": "x", "product_id": "p", "seller_id": "x"}, {"order_id": "a", "seller_id": "s"}, {}],
        "fact_payments": [{"order_id": "x"}, {"order_id": "x"}, {"order_id": "y"}, {"order_id": "a"}, {}],
        "fact_reviews": [{"order_id": "b"}, {"order_id": None}],
    }
    for table, rows in ids.items():
        spark.createDataFrame(rows, WAREHOUSE[table].ddl()).write.parquet(f"{out}/{table}/made")
        entry = {"status": "loaded", "paths": [f"{out}/{table}/made"], "quarantine_paths": []}
        wh_mod.record_state(spark, out, table, entry)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def counted(spark, out_dir, table):
        rows = stored_table(spark, out_dir, table)
        return rows.mapInArrow(count, rows.schema) if table == "fact_orders" else rows

    monkeypatch.setattr(wh_mod, "stored_table", counted)
    orphans = {r.table_name: r.orphans for r in wh_mod.warehouse_status(spark, out).collect()}
    assert orphans == dict.fromkeys(ids, 0) | {"fact_orders": 1, "fact_order_items": 1, "fact_payments": 3}
    assert read.value == 2 * 3  # once for the customers that orders name, once for the orders that other facts name


def test_stored_rows_are_counted_when_written(spark, monkeypatch):
    out, read, stored_rows = run_folder(spark, "counted"), spark.sparkContext.accumulator(0), wh_mod.stored_rows

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def counted(spark, entry, kind="paths"):
        rows = stored_rows(spark, entry, kind)
        return rows and rows.mapInArrow(count, rows.schema)

    monkeypatch.setattr(wh_mod, "stored_rows", counted)
    a, b, other_b, no_key = ("a", "1", "x", "sp"), ("b", "2", "y", "sp"), ("b", "2", "z", "sp"), (None, "1", "x", "sp")
    # A load reads no stored row; a refresh reads the loaded and the quarantined ones for their keys.
    for job, rows, reads, numbers in (
        (wh_mod.load_warehouse, [a, a, b, other_b, no_key], 0, (1, 3)),
        (jobs.refresh_warehouse, [("c", "3", "w", "rj"), no_key], 4, (2, 4)),
    ):
        before = read.value
        status = {r.table_name: r for r in job(spark, sellers(spark, rows), out).collect()}["dim_sellers"]
        assert read.value - before == reads
        assert (status.rows, status.quarantined) == numbers
        entry = wh_mod.manifest_entry(spark, out, "dim_sellers")
        assert tuple(stored_rows(spark, entry, kind).count() for kind in ("paths", "quarantine_paths")) == numbers
