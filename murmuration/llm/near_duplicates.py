"""Near-duplicate documents by SuperMinHash signatures, banding, verification and union-find.

A document is its set of word shingles.  SuperMinHash gives each shingle a random
permutation of the signature's places and writes it to them in turn with growing
values, so that places are filled evenly and most shingles stop after the first.
Documents that agree in a band of the signature are candidates; a candidate pair
is linked only if the full sets are similar enough.

In each bucket of a band one document, the hub, is drawn by a hash, and the others are
compared with it; so a group of any number of copies gives fewer comparisons than it
has members.  The buckets of one large group have different hubs, which together link
most of it.  Each further round draws new hubs and compares only documents of
different groups with them.  What is still apart after the last round is compared
exactly, by prefix and position filters: two sets that are similar enough must share one of their
rarest shingles, and have enough shingles left from there on.  After that no pair of a
bucket is both unlinked and similar.  With the default bands a pair at exactly 0.8 is
missed about twice in 100,000.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmuration.session import cut_lineage

BANDS, ROWS = 36, 6
# Bands that each round of hubs looks at.  The first ones link most copies, which the later rounds then skip.
ROUNDS = (6, 36, 36)
# Links that one task takes over to find the groups that they make.
ONE_TASK_LINKS = 20_000
# Frequent shingles whose order the prefix filter knows, and how often each occurs at least; others come before them.
FREQUENT_SHINGLES = 100_000
LEAST_FREQUENT = 10
_BLOCK = 4096


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Sorted 64-bit hashes of the text's distinct shingles.

    Words are separated by space and tab to carriage return, and A to Z are
    lower-cased.  A text with fewer words than a shingle is one shingle; one
    without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    shingles = {b" ".join(words)} if len(words) < words_each else set(
        map(b" ".join, zip(*(words[i:] for i in range(words_each)))))
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64, len(shingles)))


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def super_minhash(elements: np.ndarray, places: int) -> np.ndarray:
    """Signature of a non-empty set; equal places estimate the Jaccard similarity.

    In step j each element writes j plus a random fraction to the j-th place of
    its own permutation.  Steps end once every place holds less than j.
    """
    signature = np.full(places, np.uint64(places) << np.uint64(40))
    for start in range(0, len(elements), _BLOCK):
        block = elements[start:start + _BLOCK]
        order, rows = None, np.arange(len(block))
        for j in range(places):
            if int(signature.max()) >> 40 < j:
                break
            random = _mixed(block + np.uint64(0x9E3779B97F4A7C15 * (j + 1) % 2**64))
            pick = j + (random % np.uint64(places - j)).astype(np.int64)
            if j == 0:
                at = first = pick
            else:
                if order is None:  # the permutation, with its first swap made up for
                    order = np.tile(np.arange(places, dtype=np.int32), (len(block), 1))
                    order[rows, first] = 0
                at = order[rows, pick]
                order[rows, pick] = order[:, j]
            np.minimum.at(signature, at, (np.uint64(j) << np.uint64(40)) + (random >> np.uint64(24)))
    return signature


def band_keys(signature: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key for each band of the signature, different between bands."""
    keys = np.arange(bands, dtype=np.uint64)
    for column in signature.reshape(bands, rows).T:
        keys = _mixed(keys * np.uint64(31) + column)
    return keys.view(np.int64)


def fingerprints(docs: DataFrame, words_each: int) -> DataFrame:
    """doc_id, n_shingles, set_id (null without words) and band keys of every row."""
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_shingles", T.LongType()),
        T.StructField("set_id", T.LongType()), T.StructField("keys", T.ArrayType(T.LongType()))])

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys = [], [], []
            for text in batch.column("text"):
                elements = shingle_set(text.as_py(), words_each)
                sizes.append(len(elements))
                ids.append(_set_id(elements) if len(elements) else None)
                keys.append(band_keys(super_minhash(elements, BANDS * ROWS)) if len(elements) else None)
            yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                                   pa.array(keys, pa.list_(pa.int64()))], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(signed, schema)


def _set_id(elements: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(elements.tobytes())).view(np.int64))


def _sets(docs: DataFrame, wanted: DataFrame, words_each: int) -> DataFrame:
    """set_id and elements of the rows of ``docs`` whose doc_id is in ``wanted``, each set once."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), words_each) for text in batch.column("text")]
            yield pa.record_batch([pa.array([_set_id(x) for x in found], pa.int64()),
                                   pa.array([x.tobytes() for x in found], pa.binary())], names=["set_id", "elements"])

    return (docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("_doc")), "left_semi")
            .mapInArrow(elements, "set_id long, elements binary").dropDuplicates(["set_id"]))


def similar_sets(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full sets have at least ``threshold`` of their union in common."""
    percent = round(100 * threshold)

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    first = sets.select(F.col("set_id").alias("a"), F.col("elements").alias("x"))
    second = sets.select(F.col("set_id").alias("b"), F.col("elements").alias("y"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInArrow(verified, "a long, b long")


def rare_shingles(sets: DataFrame, threshold: float) -> DataFrame:
    """Of each set, the rarest shingles that a similar set must share one of.

    Columns: set_id, size, shingle, and left, the shingles from this one on.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(x.as_py(), np.int64) for x in batch.column("elements")]
            shingle, n = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_counts=True)
            yield pa.record_batch([pa.array(shingle[n > 1]), pa.array(n[n > 1])], names=["shingle", "n"])

    frequent = (sets.select("elements").mapInArrow(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= LEAST_FREQUENT).orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toPandas().sort_values("shingle"))
    shared = sets.sparkSession.sparkContext.broadcast((frequent["shingle"].to_numpy(), frequent["n"].to_numpy()))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value
        for batch in batches:
            for set_id, elements in zip(batch.column("set_id"), batch.column("elements")):
                elements = np.frombuffer(elements.as_py(), np.int64)
                at = np.minimum(np.searchsorted(known, elements), max(0, len(known) - 1))
                count = np.where(known[at] == elements, counts[at], 0) if len(known) else np.zeros(len(elements))
                first = np.lexsort((elements, count))[:len(elements) - math.ceil(threshold * len(elements) - 1e-6) + 1]
                yield pa.record_batch([pa.array([set_id.as_py()] * len(first), pa.int64()),
                                       pa.array([len(elements)] * len(first), pa.int64()), pa.array(elements[first]),
                                       pa.array(len(elements) - np.arange(len(first)))],
                                      names=["set_id", "size", "shingle", "left"])

    return sets.mapInArrow(prefixes, "set_id long, size long, shingle long, left long")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and the smallest node of its group, by union-find over all links of the task."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    for batch in batches:
        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    yield pa.record_batch([pa.array(parent, pa.int64()), pa.array([root(node) for node in [*parent]], pa.int64())], names=["node", "parent"])


def connected_groups(links: DataFrame) -> DataFrame:
    """node and group for every node of ``links`` (a, b).

    Every node hangs itself under its smallest neighbour, then links are redrawn
    between the roots.  Node ids must be in random order, as hashes are, so that
    each round removes a constant share of the nodes.  Once few links are left, one
    task joins their ends by union-find.
    """
    links, groups, few = cut_lineage(links.where("a <> b").distinct()), None, False
    while not few:
        few = links.count() <= ONE_TASK_LINKS
        if few:
            parents = links.coalesce(1).mapInArrow(_joined, "node long, parent long")
        else:
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            parents = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent"))
                                  .select("node", F.least("node", "parent").alias("parent")))
            for end in ("a", "b"):
                links = links.join(parents.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("parent", end)
            links = cut_lineage(links.where("a <> b").distinct())
        if groups is None:
            groups = parents.withColumnRenamed("parent", "group")
        else:
            groups = groups.join(parents.withColumnRenamed("node", "group"), "group", "left").select(
                "node", F.coalesce("parent", "group").alias("group"))
    return cut_lineage(groups)


def _with_groups(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    """``rows`` with each set's ``group``, its own id as long as nothing is linked to it."""
    if groups is None:
        return rows.withColumn("group", F.col("set_id"))
    return rows.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))


def _beside_hubs(members: DataFrame, groups: DataFrame | None, number: int) -> DataFrame:
    """The members of each bucket that are in another group than its hub, drawn anew for each ``number``."""
    grouped = _with_groups(members, groups)
    drawn = F.struct(F.xxhash64("set_id", "key", F.lit(number)).alias("draw"), "set_id", "size", "group")
    hubs = grouped.groupBy("key").agg(F.min(drawn).alias("hub"), F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high")
    return grouped.join(hubs.select("key", "hub"), "key").where(F.col("group") != F.col("hub.group"))


def group_near_duplicates(docs: DataFrame, words_each: int = 5, threshold: float = 0.8) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Linked rows, directly or through others, form a component; its id is its
    smallest doc_id, and ``kept`` marks the row that carries it.  Null texts and
    texts without words have an empty set and stay alone; very long texts count
    with all their shingles.  Rows with a null doc_id are compared like others; a
    component without any other id has a null id and keeps its rows.
    """
    prints = cut_lineage(fingerprints(docs, words_each))
    distinct = prints.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("_doc"), F.first("n_shingles").alias("size"), F.first("keys").alias("keys"))
    places = distinct.select("set_id", "size", F.posexplode("keys").alias("band", "key"))
    shared = places.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    members = cut_lineage(places.join(shared, "key").select("set_id", "size", "band", "key"))
    inside = members.select("set_id").distinct()
    sets = cut_lineage(_sets(docs, distinct.join(inside, "set_id", "left_semi").select("_doc"), words_each))

    links, groups = None, None
    for number, bands in enumerate(ROUNDS):
        pairs = _beside_hubs(members.where(F.col("band") < bands), groups, number).where(
            F.least("size", "hub.size") >= threshold * F.greatest("size", "hub.size") - 1e-6
        ).select(F.least("set_id", "hub.set_id").alias("a"), F.greatest("set_id", "hub.set_id").alias("b")).distinct()
        found = cut_lineage(similar_sets(pairs, sets, threshold))
        links = found if links is None else links.unionByName(found)
        groups = connected_groups(links)

    outside = _beside_hubs(members, groups, 0).select("set_id").distinct()
    rare = cut_lineage(_with_groups(rare_shingles(sets, threshold), groups))
    rest = rare.join(outside, "set_id", "left_semi").select(
        "shingle", F.col("set_id").alias("a"), F.col("size").alias("a_size"), F.col("left").alias("a_left"),
        F.col("group").alias("a_group")
    ).join(rare, "shingle").where(
        (F.col("a_group") != F.col("group"))
        & (F.least("left", "a_left") >= threshold / (1 + threshold) * (F.col("size") + F.col("a_size")) - 1e-6))
    rest = rest.select(F.least("a", "set_id").alias("a"), F.greatest("a", "set_id").alias("b")).distinct()
    groups = connected_groups(links.unionByName(similar_sets(rest, sets, threshold)))

    # Components are found among different sets, so copies of one text meet only in the last join.
    grouped = _with_groups(distinct.select("set_id", "_doc"), groups)
    smallest = grouped.groupBy("group").agg(F.min("_doc").alias("component_id"))
    components = grouped.join(smallest, "group").select("set_id", "component_id")
    found = prints.where("set_id is not null").join(components, "set_id").select("doc_id", "n_shingles", "component_id")
    alone = prints.where("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
