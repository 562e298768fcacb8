"""The marketplace warehouse: cleaned sources, loaded tables and their writers.

``Warehouse`` builds every cleaned and loaded table lazily from a folder of
raw exports, so a report reading ``fact_orders`` plans the whole chain
(scan -> clean -> conform -> key validation -> aggregate) as one Catalyst
plan. When a loaded warehouse folder is given (see :func:`load_warehouse`),
tables are read from it instead and nothing upstream is recomputed.

Writes are atomic per table: a table is written to a fresh folder, and only
then a small manifest entry naming that folder is committed. Readers and
restarts trust the manifest alone, so a load stopped mid-write leaves no
partial table visible and a restart rewrites only unfinished tables.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import cleaning
from tradewind.operators.conform import (
    CONFLICT,
    LOAD_ORDER,
    WAREHOUSE,
    LoadResult,
    TableSpec,
    conform,
    flag_rows,
    load_table,
    split_rows,
)
from tradewind.operators.joins import checked_broadcast
from tradewind.sources.raw import optional_raw


class Warehouse:
    """Lazy cleaned and loaded tables over one folder of raw exports."""

    def __init__(self, spark: SparkSession, raw_dir: str, stored_dir: str | None = None):
        self.spark = spark
        self.raw_dir = raw_dir
        self.stored_dir = stored_dir
        self._raw: dict[str, DataFrame | None] = {}
        self._cleaned: dict[str, DataFrame | None] = {}
        self._loads: dict[str, LoadResult | None] = {}

    def raw(self, name: str) -> DataFrame | None:
        if name not in self._raw:
            self._raw[name] = optional_raw(self.spark, self.raw_dir, name)
        return self._raw[name]

    def cleaned(self, cleaner: str) -> DataFrame | None:
        """Output of a source cleaner, or None when its main input is absent."""
        if cleaner not in self._cleaned:
            source, fn = cleaning.CLEANERS[cleaner]
            raw = self.raw(source)
            if raw is None:
                out = None
            elif cleaner == "clean_products":
                out = fn(raw, self.raw("category_names"))
            else:
                out = fn(raw)
            self._cleaned[cleaner] = out
        return self._cleaned[cleaner]

    def load(self, table: str) -> LoadResult | None:
        """Loaded and quarantined rows of one warehouse table (None if its input is absent)."""
        if table not in self._loads:
            spec = WAREHOUSE[table]
            cleaned = self.cleaned(spec.cleaner)
            self._loads[table] = None if cleaned is None else load_table(cleaned, spec)
        return self._loads[table]

    def table(self, table: str) -> DataFrame:
        """Rows of a warehouse table; an error when its input is absent or its load failed.

        With a stored warehouse, only tables that it never loaded are built from the exports.
        """
        if self.stored_dir is not None:
            entry = manifest_entry(self.spark, self.stored_dir, table)
            if entry is not None and not entry["paths"]:
                raise RuntimeError(f"{table} is not in {self.stored_dir}: its load was {entry['status']}")
            if entry is not None:
                return stored_table(self.spark, self.stored_dir, table)
        res = self.load(table)
        if res is None:
            source = cleaning.CLEANERS[WAREHOUSE[table].cleaner][0]
            raise FileNotFoundError(f"{table} needs {source}, which is absent in {self.raw_dir}")
        return res.loaded


# ---------------------------------------------------------------------------
# Manifest: which table folders are complete.
# ---------------------------------------------------------------------------


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file by writing a temporary file and renaming it."""
    jvm = spark._jvm
    tmp = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, tmp_p = _fs(spark, tmp)
    out = fs.create(tmp_p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    final_p = jvm.org.apache.hadoop.fs.Path(path)
    if not fs.rename(tmp_p, final_p):
        raise RuntimeError(f"could not commit {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """File names directly inside ``folder`` (empty when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def commit_version(spark: SparkSession, folder: str, version: int, payload: dict) -> None:
    """Commit an immutable, numbered state record (never overwritten)."""
    write_text_atomically(spark, f"{folder}/v{version:012d}.json", json.dumps(payload))


def latest_version(spark: SparkSession, folder: str) -> dict | None:
    """The committed state record with the highest number, if any."""
    names = sorted(n for n in list_names(spark, folder) if n.startswith("v") and n.endswith(".json"))
    if not names:
        return None
    return json.loads(read_text(spark, f"{folder}/{names[-1]}"))


def manifest_entry(spark: SparkSession, out_dir: str, table: str) -> dict | None:
    """The latest record of a table's load, if any."""
    attempts = _attempts(spark, out_dir, table)
    return json.loads(read_text(spark, f"{out_dir}/_manifest/{attempts[-1]}")) if attempts else None


def _attempts(spark: SparkSession, out_dir: str, table: str) -> list[str]:
    """Names of a table's load records, oldest first; records are never overwritten."""
    names = list_names(spark, f"{out_dir}/_manifest")
    return sorted(n for n in names if n.startswith(f"{table}.") and n.endswith(".json"))


def stored_rows(spark: SparkSession, entry: dict, kind: str = "paths") -> DataFrame | None:
    """The rows that a load record names, as they are stored.

    Quarantined rows have a ``reason``; loaded ones, where the table has a key, their number of ``_copies``.
    """
    if not entry[kind]:
        return None
    return spark.read.parquet(*entry[kind]).drop("reason" if kind == "paths" else "_copies")


def stored_table(spark: SparkSession, out_dir: str, table: str, quarantine: bool = False) -> DataFrame | None:
    """A committed warehouse table (or its quarantine) from a load folder; None if it isn't loaded."""
    entry = manifest_entry(spark, out_dir, table)
    rows = entry and stored_rows(spark, entry, "quarantine_paths" if quarantine else "paths")
    return rows and rows.select(*WAREHOUSE[table].column_names, *(["reason"] if quarantine else []))


STATUS_SCHEMA = "table_name string, status string, rows bigint, quarantined bigint, orphans bigint"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


ROW_GROUP_BYTES = 128 * 1024 * 1024  # what Parquet's writer collects before it writes


def _write_rows(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``rows``, by default to a new folder. Ids make up most of the tables, and zstd about halves those in hexadecimal."""
    rows.write.mode(mode).option("compression", "zstd").parquet(path)


def _append_rows(rows: DataFrame, path: str) -> int:
    """Add ``rows`` to a folder; return their number, which is counted as they are written."""
    written = Observation()
    _write_rows(rows.observe(written, F.count(F.lit(1)).alias("rows")), path, "append")
    return written.get["rows"]


def _write_outcomes(rows: DataFrame, path: str, outcomes: tuple[str, ...]) -> tuple[dict[str, str], dict[str, int]]:
    """Write ``rows`` to a new folder for each ``outcome``, in one pass over them; return these folders and their row counts.

    A task keeps a file open per outcome, which saves sorting its rows. Row groups are smaller by as much, so that the
    open files take no more memory than one does. An outcome without rows gets a file that only names the columns.
    """
    conf, open_files = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(open_files)
    conf.set(open_files, len(outcomes))
    written = Observation()
    counts = [F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in outcomes]
    try:
        writer = rows.observe(written, *counts).write.partitionBy("outcome").option("compression", "zstd")
        writer.option("parquet.block.size", ROW_GROUP_BYTES // len(outcomes)).parquet(path)
    finally:
        conf.set(open_files, before)
    folders = {outcome: f"{path}/outcome={outcome}" for outcome in outcomes}
    for folder in folders.values():
        _write_rows(rows.drop("outcome").limit(0), folder, "append")
    return folders, written.get


# So many hashes of keys take about 100 MB of an executor's memory. More of them join by shuffle.
MAX_SHARED_KEYS = 2_000_000


def _shared_keys(spark: SparkSession, spec: TableSpec, new: DataFrame, stored: list[DataFrame], path: str) -> DataFrame:
    """Hashes of the keys that a new row shares with another row, new or stored; written to ``path``.

    Only these need a comparison of whole rows. Different keys may have one hash; they are then compared in vain.
    ``_held_by`` is written too: the sum of 1 for new rows, 2 for the first of ``stored`` and 4 for the second.
    """
    key_hash, keys = F.xxhash64(*spec.key).alias("_key_hash"), list(spec.key)
    hashes = new.na.drop(subset=keys).select(key_hash, F.lit(1).alias("_held_by"))
    for place, rows in enumerate(stored, 1):
        hashes = hashes.unionAll(rows.na.drop(subset=keys).select(key_hash, F.lit(2**place)))
    counts = hashes.groupBy("_key_hash").agg(F.bit_or("_held_by").alias("_held_by"), F.count(F.lit(1)).alias("_rows"))
    _write_rows(counts.where("_held_by % 2 = 1 and _rows > 1").select("_key_hash", "_held_by"), path)
    return checked_broadcast(spark.read.schema("_key_hash bigint").parquet(path), MAX_SHARED_KEYS)


def _by_hash(rows: DataFrame, spec: TableSpec, shared: DataFrame, how: str) -> DataFrame:
    """Rows joined with the shared keys; with ``left``, ``_key_hash`` is null where a row's key isn't shared."""
    return rows.join(shared, F.xxhash64(*spec.key) == F.col("_key_hash"), how)


def write_load(wh: Warehouse, table: str, path: str) -> dict | None:
    """Write a table's loaded and quarantined rows; return their folders and numbers, or None if its source is absent.

    The source is read and parsed once. Key checks need the rows several times, so these are written once before.
    """
    spec = WAREHOUSE[table]
    cleaned = wh.cleaned(spec.cleaner)
    if cleaned is None:
        return None
    flagged = flag_rows(conform(cleaned, spec), spec)
    if spec.key:
        return _merge_keyed(wh.spark, {"paths": [], "quarantine_paths": []}, flagged, table, path)
    outcome = F.when(F.col("_problems") == "", "loaded").otherwise("quarantined").alias("outcome")
    rows = flagged.select(*spec.column_names, F.col("_problems").alias("reason"), outcome)
    folders, counts = _write_outcomes(rows, path, ("loaded", "quarantined"))
    return {"paths": [folders["loaded"]], "quarantine_paths": [folders["quarantined"]], **_row_counts(counts)}


def _row_counts(counts: dict[str, int]) -> dict[str, int]:
    """The numbers of loaded and quarantined rows, as a load record names them."""
    return {"rows": counts["loaded"], "quarantined": counts["quarantined"]}


def fresh_paths(out_dir: str, table: str) -> tuple[str, str]:
    """New folders for a table's rows and its quarantined rows."""
    run = uuid.uuid4().hex[:12]
    return f"{out_dir}/{table}/{run}", f"{out_dir}/_quarantine/{table}/{run}"


def record_state(spark: SparkSession, out_dir: str, table: str, entry: dict, counted: bool = False) -> None:
    """Commit the state of a table: what it holds from now on. Earlier records stay.

    Its stored rows are counted, unless ``entry`` has their numbers from writing them (``counted``).
    """
    counts = {} if counted else {
        "rows": stored_rows(spark, entry).count() if entry["paths"] else 0,
        "quarantined": stored_rows(spark, entry, "quarantine_paths").count() if entry["quarantine_paths"] else 0,
    }
    n = len(_attempts(spark, out_dir, table))
    name = f"{table}.retry-{n:06d}.json" if n else f"{table}.json"
    write_text_atomically(spark, f"{out_dir}/_manifest/{name}", json.dumps({"table": table, **entry, **counts}))


def _load_one(wh: Warehouse, out_dir: str, table: str) -> dict:
    """Write one table and its quarantine to fresh folders; return its new state."""
    path, _ = fresh_paths(out_dir, table)
    none = {"paths": [], "quarantine_paths": [], "rows": 0, "quarantined": 0}
    try:
        written = write_load(wh, table, path)
    except Exception as exc:  # an unreadable source or a failed write does not stop the others
        return {**none, "status": "failed", "error": str(exc).strip().splitlines()[0][:500]}
    return {**written, "status": "loaded"} if written else {**none, "status": "skipped"}


def orphan_counts(spark: SparkSession, out_dir: str) -> dict[str, int]:
    """Per stored fact table, the rows with a non-null reference missing from its parent.

    All references to one parent are counted per id together, so that the parent's ids are read and shuffled once.
    """
    facts, children = {}, {}
    for table in LOAD_ORDER:
        if WAREHOUSE[table].references and (rows := stored_table(spark, out_dir, table)) is not None:
            facts[table] = rows
            for col, parent, parent_col in WAREHOUSE[table].references:
                children.setdefault((parent, parent_col), []).append((table, col))
    folder, counts = f"{out_dir}/_orphans/{uuid.uuid4().hex[:12]}", {}
    for (parent, parent_col), columns in children.items():
        ids = [facts[table].select(F.col(col).alias("_id"), F.lit(table).alias("_table")) for table, col in columns]
        known = stored_table(spark, out_dir, parent)
        if known is not None:
            ids.append(known.select(F.col(parent_col).alias("_id"), F.lit(parent).alias("_table")))
        tables = [parent, *(table for table, _ in columns)]
        per_id = reduce(DataFrame.unionAll, ids).where("_id is not null").groupBy("_id")
        per_id = per_id.agg(*(F.count_if(F.col("_table") == table).alias(table) for table in tables))
        _write_rows(per_id.where(F.col(parent) == 0).drop(parent), f"{folder}/{parent}")
    for table, rows in facts.items():
        missing = {
            col: spark.read.schema(f"_id string, {table} bigint").parquet(f"{folder}/{parent}").where(F.col(table) > 0)
            for col, parent, _ in WAREHOUSE[table].references
        }
        if len(missing) == 1:
            (found,) = missing.values()
            counts[table] = found.agg(F.sum(table)).first()[0] or 0
            continue
        orphan = F.lit(False)
        for col, found in missing.items():
            found = found.select(F.col("_id").alias(col), F.lit(True).alias(f"_no_{col}"))
            rows = rows.join(checked_broadcast(found, MAX_SHARED_KEYS // 4), col, "left")
            orphan = orphan | F.col(f"_no_{col}").isNotNull()
        counts[table] = rows.where(orphan).count()
    remove_own_folder(spark, folder)
    return counts


def load_warehouse(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    tables: tuple[str, ...] | None = None,
) -> DataFrame:
    """Load the nine warehouse tables (dimensions first) into ``out_dir``.

    Tables already loaded into ``out_dir`` are kept as they are, so calling this again
    after a stop resumes the load; failed and skipped tables are tried again. Returns one status row per
    table: status, rows written, quarantined rows and orphan references.
    """
    wh = Warehouse(spark, raw_dir)
    for table in tables or LOAD_ORDER:
        entry = manifest_entry(spark, out_dir, table)
        if entry is not None and entry["status"] == "loaded":
            continue
        record_state(spark, out_dir, table, _load_one(wh, out_dir, table), counted=True)
    return warehouse_status(spark, out_dir)


def resume_warehouse_load(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Finish a stopped load: only tables that are not loaded yet are written."""
    return load_warehouse(spark, raw_dir, out_dir)


def _merge_keyed(spark: SparkSession, entry: dict, new: DataFrame, table: str, path: str) -> dict:
    """Check new rows together with all stored rows of their keys, quarantined ones included.

    Rows of other keys stay as they are. Stored files are rewritten only if they hold a key that returns.
    One pass over whole rows sets those aside that share their key; only these are shuffled.
    """
    spec, parsed, keys = WAREHOUSE[table], f"{path}-parsed", f"{path}-shared"
    cols, reason = spec.column_names, F.col("reason")
    _write_rows(new, parsed)
    new = spark.read.schema(new.schema).parquet(parsed)
    earlier = {kind: stored_rows(spark, entry, kind) for kind in ("paths", "quarantine_paths") if entry[kind]}
    shared = _shared_keys(spark, spec, new, list(earlier.values()), keys)
    held_by = spark.read.schema("_held_by int").parquet(keys).agg(F.bit_or("_held_by")).first()[0] or 0

    rows, kept = new.select(*cols, "_copies", F.col("_problems").alias("reason")), dict(entry)
    for place, (kind, stored) in enumerate(earlier.items(), 1):
        if held_by & 2**place:
            added = {"reason": F.lit("")} if kind == "paths" else {"_copies": F.lit(1).cast("bigint")}
            rows, kept[kind] = rows.unionByName(stored.withColumns(added).select(*rows.columns)), []
    outcome = F.when(F.col("_key_hash").isNotNull(), "compared").when(reason == "", "loaded").otherwise("quarantined")
    marked = _by_hash(rows, spec, shared, "left").select(*rows.columns, outcome.alias("outcome"))
    folders, counts = _write_outcomes(marked, path, ("loaded", "quarantined", "compared"))
    if held_by:
        problems = F.when(reason == CONFLICT, "").otherwise(reason).alias("_problems")
        compared = spark.read.schema(rows.schema).parquet(folders["compared"]).select(*cols, "_copies", problems)
        found = split_rows(compared, spec)
        counts["loaded"] += _append_rows(found.counted.withColumn("reason", F.lit("")), folders["loaded"])
        quarantined = found.quarantined.withColumn("_copies", F.lit(1).cast("bigint"))
        counts["quarantined"] += _append_rows(quarantined, folders["quarantined"])
    for part in (parsed, keys, folders["compared"]):
        remove_own_folder(spark, part)
    for kind, outcome, number in (("paths", "loaded", "rows"), ("quarantine_paths", "quarantined", "quarantined")):
        counts[outcome] += entry[number] if kept[kind] else 0
    return {
        "paths": [*kept["paths"], folders["loaded"]],
        "quarantine_paths": [*kept["quarantine_paths"], folders["quarantined"]],
        **_row_counts(counts),
    }


def refresh_warehouse(spark: SparkSession, raw_dir: str, out_dir: str, delivery: str | None = None) -> DataFrame:
    """Add new exports to a stored warehouse, as if they had been there at its first load.

    Only the new exports are parsed. A stored row whose key returns in a different row moves to
    quarantine with it. Name the ``delivery`` to be able to run a stopped refresh again: tables that
    took it in before are left alone. A table without a new export stays as it is. The files of the state before are kept,
    so that running queries can finish. Returns the same status rows as :func:`load_warehouse`.
    """
    wh = Warehouse(spark, raw_dir)
    delivery = delivery or uuid.uuid4().hex
    for table in LOAD_ORDER:
        entry = manifest_entry(spark, out_dir, table)
        if entry is not None and entry["status"] == "failed":
            raise RuntimeError(f"{table} was never loaded into {out_dir}: {entry['error']}")
        taken = (entry or {}).get("deliveries", [])
        if delivery in taken:
            continue
        if entry is None or entry["status"] == "skipped":
            state = {**_load_one(wh, out_dir, table), "deliveries": [*taken, delivery]}
            record_state(spark, out_dir, table, state, counted=True)
            continue
        spec = WAREHOUSE[table]
        path, _ = fresh_paths(out_dir, table)
        if spec.key:
            cleaned = wh.cleaned(spec.cleaner)
            if cleaned is None:
                continue
            state = _merge_keyed(spark, entry, flag_rows(conform(cleaned, spec), spec), table, path)
        else:
            written = write_load(wh, table, path)
            if written is None:
                continue
            state = {name: entry[name] + added for name, added in written.items()}  # folders, and numbers of rows
        state = {**entry, "status": "loaded", **state, "deliveries": [*taken, delivery]}
        record_state(spark, out_dir, table, state, counted=True)
    return warehouse_status(spark, out_dir)


def warehouse_status(spark: SparkSession, out_dir: str) -> DataFrame:
    rows, orphans = [], orphan_counts(spark, out_dir)
    for table in LOAD_ORDER:
        entry = manifest_entry(spark, out_dir, table)
        if entry is None:
            continue
        rows.append((table, entry["status"], int(entry["rows"]), int(entry["quarantined"]), orphans.get(table, 0)))
    return spark.createDataFrame(rows, STATUS_SCHEMA)
