"""Near-duplicate groups by dart MinHash signatures and banded joins.

Every element of a document owns a region of the plane of weight and time. Darts,
drawn by hashing, hit it at random times, each for one of the signature's
coordinates, and a coordinate keeps its earliest dart. The expected number of
darts looked at is the same for every document, however long it is. Two documents share
a coordinate with the probability of their weighted Jaccard similarity.

Documents that agree on a whole band of coordinates meet in a bucket. There each
one is compared in full with the bucket's hub, so that a bucket of any size gives
as many pairs as it has members. Where some don't resemble the hub, the best of them
becomes the next one, HUBS times at most for each of the 24 buckets of a document.

Members of a bucket that are still in different groups then go through an exact
similarity join. Two similar texts share one of their rarest shingles, so only
these are joined, and only pairs of different groups are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.common import read_table, written
from tradewind.llm.shingles import SIMILARITY, ShingleHasher, mixed

BANDS, ROWS = 24, 5  # a pair of similarity 0.8 misses every band seven times in 100,000
COORDINATES = BANDS * ROWS
HUBS = 3
FILTER_BITS = 2**24  # fixed, so that the filter can be sent to every task: 2 MB
COUNTERS = 2**20  # fixed, so that the counts of shingles can be sent to every task: 8 MB


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, owners: np.ndarray, n_owners: int, size: int = COORDINATES
) -> np.ndarray:
    """Signatures (owner x coordinate) of weighted sets.

    ``elements`` are 64-bit hashes, distinct for each owner, ``weights`` are
    positive, and every owner has an element.
    """
    out = np.zeros((n_owners, size), dtype=np.uint64)
    total = np.bincount(owners, weights, minlength=n_owners)
    until = (size * math.log(size) + 2 * size) / total  # enough darts to hit every coordinate, mostly
    # Layers of weight 1 have darts of their own, so a heavier element adds darts to a lighter one's.
    layers = np.ceil(weights).astype(np.int64)
    source = np.repeat(np.arange(len(elements)), layers)
    layer = np.arange(len(source)) - np.repeat(np.cumsum(layers) - layers, layers)
    cells = elements[source] + layer.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    room, owner = weights[source] - layer, owners[source]
    while len(cells):
        hits = []
        now, cell, space, of = np.zeros(len(cells)), cells, room, owner
        while len(cell):
            dart = mixed(cell)
            chance = (dart >> np.uint64(11)).astype(np.float64) * 2.0**-53
            now = now - np.log1p(-chance)
            going = now <= until[of]
            now, cell, space, of, dart = now[going], cell[going], space[going], of[going], dart[going]
            aim = mixed(dart + np.uint64(1))
            coordinate = (aim & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)
            height = (aim >> np.uint64(32)).astype(np.float64) * 2.0**-32
            inside = height < space
            hits.append((of[inside] * size + coordinate[inside].astype(np.int64), now[inside], aim[inside]))
            cell = cell + np.uint64(0xA0761D6478BD642F)
        place, time, dart = (np.concatenate(x) for x in zip(*hits, strict=True))
        # Sorting by place and then time; positive floats order like their bits.
        _, first_of = np.unique(place, return_inverse=True)
        order = np.argsort(first_of.astype(np.uint64) << np.uint64(40) | time.view(np.uint64) >> np.uint64(23))
        place = place[order]
        first = np.concatenate([[True], place[1:] != place[:-1]]) if len(place) else np.zeros(0, dtype=bool)
        out.reshape(-1)[place[first]] = dart[order][first]
        # Owners with a coordinate that no dart hit throw for longer.
        hit = np.bincount(place[first] // size, minlength=n_owners)
        again = np.zeros(n_owners, dtype=bool)
        again[np.unique(owner)] = True
        again &= hit < size
        until = np.where(again, until * 2, until)
        left = again[owner]
        cells, room, owner = cells[left], room[left], owner[left]
    return out


def sketches(documents: DataFrame) -> DataFrame:
    """(doc_id, print, bands) of the documents that have words.

    ``print`` identifies the sequence of words; ``bands`` are the bucket keys.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = ShingleHasher()
        band = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            for at in range(0, len(batch), 250):
                rows = batch.iloc[at : at + 250]
                words = [hasher.words(t) for t in rows["text"]]
                rows = rows[[len(w) > 0 for w in words]]
                words = [w for w in words if len(w)]
                if not words:
                    continue
                sets = [hasher.shingles(w) for w in words]
                owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                elements = np.concatenate(sets)
                signature = dart_signatures(elements, np.ones(len(elements)), owners, len(sets))
                keys = np.tile(band, (len(sets), 1))
                for i in range(ROWS):
                    keys = mixed(keys + signature[:, i::ROWS])
                prints = [xxhash.xxh3_128_digest(w.tobytes()) for w in words]
                yield pd.DataFrame({"doc_id": rows["doc_id"], "print": prints, "bands": list(keys.view(np.int64))})

    return (
        documents.select("doc_id", "text")
        .filter(F.col("doc_id").isNotNull())
        .mapInPandas(sketch, "doc_id bigint, print binary, bands array<bigint>")
    )


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bit map of hashed ``id`` values: rows it doesn't know are certainly not among them."""
    place = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = ids.groupBy(F.floor(place / 32).alias("word")).agg(
        F.bit_or(F.pow(F.lit(2), place % 32).cast("long")).alias("bits")
    )
    found = words.toPandas()  # FILTER_BITS / 32 rows at most
    out = np.zeros(FILTER_BITS // 32, dtype=np.int64)
    out[found["word"]] = found["bits"]
    return out


def shingle_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, shingles): the distinct shingle hashes of the documents listed in ``ids``.

    A bit map drops most other texts before any is shuffled or hashed.
    """
    known = documents.sparkSession.sparkContext.broadcast(id_filter(ids))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = ShingleHasher()
        for batch in batches:
            place = batch["place"].to_numpy()
            batch = batch[(known.value[place // 32] >> (place % 32)) & 1 == 1]
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at : at + 1000]
                sets = [hasher.shingles(hasher.words(t)).view(np.int64) for t in rows["text"]]
                yield pd.DataFrame({"id": rows["doc_id"], "shingles": sets})

    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FILTER_BITS))
    texts = documents.filter(F.col("doc_id").isNotNull()).select("doc_id", "text", place.alias("place"))
    return texts.mapInPandas(hashed, "id bigint, shingles array<bigint>").join(ids, "id", "left_semi")


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every id in ``edges`` (a, b): the smallest id that it is linked with.

    Each round links neighbours to the smallest id around them, first from the
    smaller and then from the larger end, until nothing changes.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        up = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = up.groupBy("a").agg(F.min("b").alias("low"))
        down = up.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = written(down.filter("a != b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(
                edges.select("b", "b").distinct()
            )
        before = state


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least the given Jaccard similarity."""
    first = sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set"))
    second = sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    sizes = F.size("a_set") + F.size("b_set")
    fits = F.least(F.size("a_set"), F.size("b_set")) >= similarity * F.greatest(F.size("a_set"), F.size("b_set"))
    return pairs.join(first, "a").join(second, "b").filter(fits).filter(
        shared >= similarity * (sizes - shared)
    ).select("a", "b")


def _rare_shingles(sets: DataFrame, similarity: float) -> DataFrame:
    """(id, size, place, shingle) of the rarest shingles of each set, of which similar sets share one.

    Shingles are ordered by how many sets hold them. Counters are shared by hash,
    so a count may be too high, which changes the order but not what is found.
    """
    counter = F.pmod(F.col("shingle"), F.lit(COUNTERS)).alias("counter")
    counts = sets.select(F.explode("shingles").alias("shingle")).groupBy(counter).agg(F.count("*").alias("uses"))
    found = counts.toPandas()  # COUNTERS rows at most
    uses = np.zeros(COUNTERS, dtype=np.int64)
    uses[found["counter"]] = found["uses"]
    known = sets.sparkSession.sparkContext.broadcast(uses)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places, kept = [], []
            for shingles in batch["shingles"]:
                held = known.value[shingles % COUNTERS]
                order = np.lexsort((shingles, held))[: len(shingles) - math.ceil(similarity * len(shingles) - 1e-9) + 1]
                places.append(np.flatnonzero(held[order] > 1))  # what only one set holds joins nothing
                kept.append(shingles[order[places[-1]]])
            if kept:
                out = pd.DataFrame({"id": batch["id"], "size": batch["shingles"].map(len)})
                out = out.loc[out.index.repeat([len(k) for k in kept])]
                yield out.assign(place=np.concatenate(places), shingle=np.concatenate(kept))

    return sets.select("id", "shingles").mapInPandas(rarest, "id bigint, size int, place int, shingle bigint")


def _links_between_groups(members: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """(a, b) of similar texts that share a bucket and are in different groups.

    ``members`` (bucket, id) are those not yet compared with each other. In every
    such pair, one text is outside the bucket's largest group.
    """
    placed = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = (
        placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
        .groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("groups"))
        .filter("groups > 1")
    )
    apart = written(
        placed.join(main, "bucket").groupBy("id", "component").agg(F.max(F.expr("component != main")).alias("outside")),
        "apart",
    )
    sets = written(sets.join(apart.select("id"), "id"), "apart-sets")
    rare = written(_rare_shingles(sets, similarity).join(apart, "id"), "rare-shingles")
    a, b = rare.filter("outside").alias("a"), rare.alias("b")
    # The sets share no more than what follows their first common shingle.
    least = similarity / (1 + similarity) * (F.col("a.size") + F.col("b.size")) - 1e-6
    rest = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    pairs = a.join(
        b,
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.component") != F.col("b.component"))
        & (~F.col("b.outside") | (F.col("a.id") < F.col("b.id")))
        & (F.least("a.size", "b.size") >= least)
        & (rest >= least),
    )
    return _similar(pairs.select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct(), sets, similarity)


def near_duplicate_groups(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, group_id) per document; a group's id is its smallest doc_id.

    Texts with the same words are copies, whatever their marks and case. A
    document without words, or with a null text, is a group of its own; rows
    without a doc_id are left out.
    """
    drawn = written(sketches(documents), "sketches")
    copies = written(drawn.groupBy("print").agg(F.min("doc_id").alias("id")), "copies")
    texts = drawn.join(copies.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    met = texts.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    shared = met.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    met = written(met.join(shared, "bucket"), "buckets")
    # A text with few changes shares most buckets with the others: it makes the best hub.
    reach = written(met.groupBy("id").agg(F.sum("members").alias("reach")), "reach")
    sets = written(shingle_sets(documents, reach.select("id")), "shingle-sets")
    met = written(met.select("bucket", "id").join(reach, "id"), "members")
    waiting, links, compared = met, None, None
    for _ in range(HUBS):
        hubs = written(waiting.groupBy("bucket").agg(F.max(F.struct("reach", "id"))["id"].alias("hub")), "hubs")
        tried = written(met.join(hubs, "bucket").filter("id != hub").select("bucket", "id", "reach", "hub"), "tried")
        pairs = tried.select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
        similar = written(_similar(pairs, sets, similarity), "similar")
        links = similar if links is None else links.unionAll(similar)
        compared = hubs if compared is None else compared.unionAll(hubs)
        # The next hub comes from those that resemble none so far.
        like = similar.select(F.col("a").alias("id"), F.col("b").alias("hub"))
        unlike = tried.join(like, ["id", "hub"], "left_anti").select("bucket", "id", "reach")
        waiting = written(
            unlike if waiting is met else unlike.join(waiting.select("bucket", "id"), ["bucket", "id"], "left_semi"),
            "waiting",
        )
    groups = written(components(links), "components")
    others = met.select("bucket", "id").join(compared.withColumnRenamed("hub", "id"), ["bucket", "id"], "left_anti")
    between = _links_between_groups(others, groups, sets, similarity)
    for end in ("a", "b"):
        of = groups.select(F.col("id").alias(end), "component")
        between = between.join(of, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    joined = components(between).select(F.col("id").alias("component"), F.col("component").alias("whole"))
    single = joined.select(F.col("component").alias("id"), "component")  # a group of one text has no links yet
    groups = groups.unionAll(single).distinct().join(joined, "component", "left")
    groups = written(groups.select("id", F.coalesce("whole", "component").alias("component")), "groups")
    named = drawn.select("doc_id", "print").join(copies, "print")
    named = named.join(groups, "id", "left").withColumn("id", F.coalesce("component", "id"))
    alone = documents.select("doc_id").filter(F.col("doc_id").isNotNull()).distinct()
    return alone.join(named.select("doc_id", "id").distinct(), "doc_id", "left").select(
        "doc_id", F.coalesce("id", "doc_id").alias("group_id")
    )


def without_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``documents`` with one document of each group, the one with the smallest doc_id."""
    surplus = near_duplicate_groups(documents, similarity).filter("group_id != doc_id").select("doc_id")
    return documents.join(written(surplus, "surplus"), "doc_id", "left_anti").select(documents.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
