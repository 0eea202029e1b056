"""Ranked lexical search: items travel past the owners of their terms and gather scores.

The documents are cut into blocks, and each block keeps one posting list per term.
Every stage owns the terms of one range of frequency, the rarest first.  Items
travel in bundles.  In each stage a bundle meets the stage's posting lists of one
block, adds whole-number contributions to its scores, and travels on with them.
It leaves behind the documents that can no longer reach the best ones of the
block, whatever the terms still to come add; so the common terms, which nearly
every document holds, leave few documents to carry on.  No result is lost by this.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmuration.session import cut_lineage

BLOCK_DOCS = 4096
# A block also ends once its texts have this many terms.
BLOCK_TERMS = 2_000_000
BUNDLE_ITEMS = 256
# Each stage but the last owns the terms that at most this share of the documents hold.
STAGE_SHARES = (1 / 64, 1 / 8)
# Bits of the filter that keeps out terms of no item; its size doesn't depend on the items.
FILTER_BITS = 1 << 20
# A term brings a document less than this times its weight, however often it occurs.
MOST_IMPACT = 1_000_000

# Letters, digits and all characters beyond ASCII belong to terms; only A to Z are lower-cased.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def text_terms(text: str | None) -> list[bytes]:
    """The text's terms in order, with repeats."""
    return (text or "").encode().translate(_FOLD).split()


def _bundles(items: DataFrame) -> DataFrame:
    """bundle, item (its number there), item_id and terms (term, uses) of every row of ``items``."""
    terms_type = pa.list_(pa.struct([("term", pa.binary()), ("uses", pa.int64())]))

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, n = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            number = np.arange(n, n + batch.num_rows)
            n += batch.num_rows
            terms = [[{"term": term, "uses": uses} for term, uses in Counter(text_terms(text.as_py())).items()]
                     for text in batch.column("text")]
            yield pa.record_batch([pa.array(task + number // BUNDLE_ITEMS), pa.array((number % BUNDLE_ITEMS).astype(np.int32)),
                                   batch.column("item_id"), pa.array(terms, terms_type)], names=["bundle", "item", "item_id", "terms"])

    kind = items.schema["item_id"].dataType.simpleString()
    return cut_lineage(items.select("item_id", "text").mapInArrow(
        bundled, f"bundle long, item int, item_id {kind}, terms array<struct<term: binary, uses: bigint>>"))


def _block(block: int, ids: pa.Array, texts: list[list[bytes]], asked: bytes) -> Iterator[pa.RecordBatch]:
    """The index rows of one block: first its documents, then a posting list for each term that ``asked`` lets in."""
    order = pc.sort_indices(ids).to_numpy()  # nulls last
    lengths = np.array([len(texts[i]) for i in order], np.int32)
    names = ["block", "term", "places", "counts", "lengths", "ids"]

    def lists(offsets: list[int] | np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))

    none = np.empty(0, np.int32)
    yield pa.record_batch([pa.array([block]), pa.array([None], pa.binary()), lists([0, 0], none), lists([0, 0], none),
                           lists([0, len(order)], lengths), lists([0, len(order)], ids.take(pa.array(order)))], names=names)
    coded = pa.array([term for i in order for term in texts[i]], pa.binary()).dictionary_encode()
    hashes = (zlib.crc32(term.as_py()) % FILTER_BITS for term in coded.dictionary)
    wanted = np.array([asked[h >> 3] >> (7 - (h & 7)) & 1 for h in hashes], bool)
    code, place = coded.indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(order)), lengths)
    if len(code):
        pair, count = np.unique((code * len(order) + place)[wanted[code]], return_counts=True)
        code, place = pair // len(order), (pair % len(order)).astype(np.int32)
        starts = np.flatnonzero(np.diff(code, prepend=-1))
        ends = np.append(starts, len(code))
        yield pa.record_batch([pa.array(np.full(len(starts), block)), coded.dictionary.take(pa.array(code[starts])), lists(ends, place),
                               lists(ends, count.astype(np.int32)), lists(ends, lengths[place]),
                               lists(np.zeros(len(ends), np.int32), ids[:0])], names=names)


def _index(docs: DataFrame, asked: np.ndarray) -> DataFrame:
    """Blocks of documents, each in order of doc_id.

    A row with a term is the posting list of one block: of each document with the
    term its place in the block, the term's count and the document's number of terms.
    The row without a term has the ids and lengths of the whole block.
    """
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(asked).tobytes())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, texts, size = TaskContext.get().partitionId() << 33, [], [], 0
        for batch in batches:
            start = 0
            for at, text in enumerate(batch.column("text"), 1):
                texts.append(text_terms(text.as_py()))
                size += len(texts[-1])
                full = len(texts) == BLOCK_DOCS or size >= BLOCK_TERMS
                if full or at == batch.num_rows:
                    ids.append(batch.column("doc_id")[start:at])
                    start = at
                if full:
                    yield from _block(block, pa.concat_arrays(ids), texts, shared.value)
                    block, ids, texts, size = block + 1, [], [], 0
        if texts:
            yield from _block(block, pa.concat_arrays(ids), texts, shared.value)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return cut_lineage(docs.select("doc_id", "text").mapInArrow(
        blocks, f"block long, term binary, places array<int>, counts array<int>, lengths array<int>, ids array<{kind}>"))


def _meeting(n_docs: int, n_terms: int, keep: int, last: bool):
    """The function that lets a bundle meet one stage's posting lists of one block."""

    def numbers(table: pa.Table, name: str, row: int) -> np.ndarray:
        return table.column(name)[row].values.to_numpy().astype(np.int64)

    def meet(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        scores, rest = np.zeros((BUNDLE_ITEMS, BLOCK_DOCS), np.int64), np.zeros(BUNDLE_ITEMS, np.int64)
        for row, (item, left) in enumerate(zip(bundles.column("item").to_pylist(), bundles.column("rest").to_pylist())):
            scores[item, numbers(bundles, "places", row)] = numbers(bundles, "scores", row)
            rest[item] = left
        for row, (weight, uses) in enumerate(zip(postings.column("weight").to_pylist(), postings.column("uses").to_pylist())):
            place, count, length = (numbers(postings, name, row) for name in ("places", "counts", "lengths"))
            spread = 25 + 75 * length * n_docs // n_terms
            gain = weight * (1_000_000_000 * count // (1000 * count + 8 * spread))
            for use in uses:
                scores[use["item"], place] += use["uses"] * gain
                rest[use["item"]] = use["rest"]
        found = []
        for item in np.flatnonzero(scores.any(axis=1)):
            score = scores[item]
            if last:
                place = np.argsort(-score, kind="stable")[:keep]
                place = place[score[place] > 0]
            else:
                place = np.flatnonzero((score > 0) & (score + rest[item] >= np.partition(score, -keep)[-keep]))
            found.append((item, rest[item], place.astype(np.int32), score[place]))
        key = (bundles if bundles.num_rows else postings).slice(0, 1)
        item, rest, place, score = zip(*found) if found else ([], [], [], [])
        return pa.table([pa.array(key["bundle"].to_pylist() * len(found), pa.int64()),
                         pa.array(key["block"].to_pylist() * len(found), pa.int64()), pa.array(item, pa.int32()), pa.array(rest, pa.int64()),
                         pa.array(place, pa.list_(pa.int32())), pa.array(score, pa.list_(pa.int64()))],
                        names=["bundle", "block", "item", "rest", "places", "scores"])

    return meet


def rank_documents(docs: DataFrame, items: DataFrame, keep: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the ``keep`` best documents for each row of ``items``.

    A term that df of N documents hold weighs floor(1000 ln((2N + 2) / (2df + 1))).  The more
    often a document holds it the less each further occurrence adds, and long documents
    gain less.  Equal scores rank by doc_id, nulls last.  Null texts have no terms; an item
    gets no row for documents that score 0.  Repeated rows, of documents and items alike,
    count and rank as rows of their own.
    """
    bundles = _bundles(items)
    asked = bundles.select("bundle", "item", F.inline("terms"))
    bits = np.zeros(FILTER_BITS, bool)
    bits[asked.select((F.crc32("term") % FILTER_BITS).alias("bit")).distinct().toPandas()["bit"].to_numpy(np.int64)] = True
    index = _index(docs, bits)
    blocks, postings = index.where("term is null"), index.where("term is not null").drop("ids")
    n_docs, n_terms = blocks.agg(
        F.coalesce(F.sum(F.size(F.filter("lengths", lambda n: n > 0))), F.lit(0)),
        F.coalesce(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)), F.lit(0))).first()

    stage = F.size(F.filter(F.array(*(F.lit(share * n_docs) for share in STAGE_SHARES)), lambda most: F.col("df") > most))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    terms = postings.groupBy("term").agg(F.sum(F.size("places")).alias("df")).select("term", weight.alias("weight"), stage.alias("stage"))
    # What the stages after this one can still add to the item.
    later = Window.partitionBy("bundle", "item").orderBy(F.desc("stage")).rangeBetween(Window.unboundedPreceding, -1)
    asked = asked.join(terms, "term").withColumn(
        "rest", F.coalesce(F.sum(F.col("uses") * F.col("weight") * MOST_IMPACT).over(later), F.lit(0)))
    asked = cut_lineage(asked.groupBy("stage", "term", "weight", "bundle").agg(
        F.collect_list(F.struct("item", "uses", "rest")).alias("uses")))

    schema = "bundle long, block long, item int, rest long, places array<int>, scores array<long>"
    travelling = docs.sparkSession.createDataFrame([], schema)
    for number in range(len(STAGE_SHARES) + 1):
        owned = postings.join(asked.where(F.col("stage") == number), "term")
        travelling = travelling.groupBy("bundle", "block").cogroup(owned.groupBy("bundle", "block")).applyInArrow(
            _meeting(n_docs, n_terms, keep, number == len(STAGE_SHARES)), schema)

    best = travelling.select("bundle", "block", "item", F.inline(F.arrays_zip("places", "scores")))
    best = best.join(blocks.select("block", F.posexplode("ids").alias("places", "doc_id")), ["block", "places"])
    order = Window.partitionBy("bundle", "item").orderBy(F.desc("scores"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep).join(
        bundles.select("bundle", "item", "item_id"), ["bundle", "item"]).select("item_id", "rank", "doc_id", F.col("scores").alias("score"))
