"""Best-fit packing of documents into training sequences by bin completion.

Documents are tokenised and, when longer than a sequence, cut.  What remains is
a bin packing problem whose items are pieces of at most ``capacity`` tokens.
Pieces of one length are interchangeable, so the search works on the number of
pieces per length, which has at most ``capacity`` entries for any corpus.  It
branches on how to fill the sequence that holds the longest piece left, tries
undominated fillings with least waste first, prunes by the waste that may still
be spent, and keeps a best-fit solution as incumbent.  The plan it returns says
which ranks of each length go where; Spark ranks the pieces and joins the plan.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmuration.llm.encoders import encoder
from murmuration.session import cut_lineage

# Fillings looked at in one search before the best solution so far is taken.
SEARCH_STEPS = 5_000
# Pieces of one length that one task ranks together.
RANK_BLOCK = 20_000

Filling = tuple[int, ...]


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, ids_crc32.

    A document is its text's ids followed by ``end_id``.  One that exceeds
    ``capacity`` is cut so that only its first piece may be shorter.  A null text
    counts as empty, so every row gives at least one piece.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                if len(ids) <= capacity:
                    edges = [0, len(ids)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    row.append(i)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[a:b].tobytes()))
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                                   pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                                   pa.array(crc, pa.int64())], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _reachable(counts: list[int], most: int) -> list[int]:
    """For each length k, the totals up to ``most`` that pieces of at most k tokens can make, as bits."""
    mask, sums = (1 << (most + 1)) - 1, [1]
    for size in range(1, most + 1):
        bits, left, step = sums[-1], min(counts[size], most // size), 1
        while left:  # 1, 2, 4 ... pieces at a time give every number of them
            step = min(step, left)
            bits |= (bits << (size * step)) & mask
            left, step = left - step, step * 2
        sums.append(bits)
    return sums


def fillings(counts: list[int], room: int, most_waste: int) -> Iterator[Filling | None]:
    """Undominated ways to fill ``room`` with lengths left, least waste first.

    A filling is dominated when one of its pieces, or two together, could make
    way for a longer single piece that is left and still fits.  Each dominated one
    gives None, so that the caller can count it as a step.
    """
    sums = _reachable(counts, room)

    def exact(total: int, longest: int) -> Iterator[Filling]:
        if total == 0:
            yield ()
            return
        for size in range(min(total, longest), 0, -1):
            for n in range(min(counts[size], total // size), 0, -1):
                if (sums[size - 1] >> (total - n * size)) & 1:
                    for rest in exact(total - n * size, size - 1):
                        yield (size,) * n + rest

    def dominated(found: Filling, waste: int) -> bool:
        singles = {(y, y + 1) for y in found}
        pairs = {(a + b, a + b) for i, a in enumerate(found) for b in found[i + 1:]}
        return any(counts[x] > found.count(x) for y, least in singles | pairs
                   for x in range(least, min(y + waste, room) + 1))

    for waste in range(0, min(most_waste, room) + 1):
        if (sums[room] >> (room - waste)) & 1:
            yield from (None if dominated(found, waste) else found for found in exact(room - waste, room))


def _take(counts: list[int], sequence: Filling) -> tuple[list[int], int]:
    """Use ``sequence`` for as many sequences as its lengths last."""
    need = {size: sequence.count(size) for size in set(sequence)}
    times = min(counts[size] // n for size, n in need.items())
    after = list(counts)
    for size, n in need.items():
        after[size] -= n * times
    return after, times


def _best_fit(counts: list[int], capacity: int) -> list[tuple[Filling, int]]:
    """Longest piece first, then always the longest piece that still fits."""
    done = []
    while any(counts):
        longest = max(size for size, n in enumerate(counts) if n)
        sequence, room, left = [longest], capacity - longest, list(counts)
        left[longest] -= 1
        while (size := next((s for s in range(min(room, longest), 0, -1) if left[s]), 0)):
            sequence.append(size)
            left[size] -= 1
            room -= size
        counts, times = _take(counts, tuple(sequence))
        done.append((tuple(sequence), times))
    return done


def complete_bins(counts: list[int], capacity: int, steps: int = SEARCH_STEPS) -> list[tuple[Filling, int]]:
    """Sequences as (lengths, how often), using all ``counts[length]`` pieces.

    Depth-first branch and bound; ends when the bound of total length over
    capacity is met, the tree is done, or after ``steps`` fillings.
    """
    total = sum(size * n for size, n in enumerate(counts))
    bound = max(math.ceil(total / capacity), sum(n for size, n in enumerate(counts) if 2 * size > capacity))
    best = _best_fit(counts, capacity)
    fewest = sum(times for _, times in best)

    def branches(left: list[int], waste: int) -> Iterator[Filling | None]:
        longest = max(size for size, n in enumerate(left) if n)
        rest = list(left)
        rest[longest] -= 1
        spare = (fewest - 1) * capacity - total - waste
        for filling in fillings(rest, capacity - longest, max(spare, 0)):
            yield None if filling is None else (longest, *filling)

    if not any(counts) or fewest == bound:
        return best
    path: list[tuple[Filling, int]] = []
    stack = [(counts, 0, branches(counts, 0))]
    while stack and steps > 0 and fewest > bound:
        left, waste, ways = stack[-1]
        sequence = next(ways, ())
        steps -= 1
        if sequence is None:
            continue
        if not sequence:
            stack.pop()
            if path:
                path.pop()
            continue
        after, times = _take(left, sequence)
        wasted = waste + (capacity - sum(sequence)) * times
        if not any(after):
            solution = [*path, (sequence, times)]
            if (n := sum(t for _, t in solution)) < fewest:
                best, fewest = solution, n
        elif total + wasted <= (fewest - 1) * capacity:
            path.append((sequence, times))
            stack.append((after, wasted, branches(after, wasted)))
    return best


def placement_plan(sequences: list[tuple[Filling, int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first_rank, last_rank, in_each, first_sequence, first_offset)."""
    rows, used, first = [], {}, 0
    for sequence, times in sequences:
        offset = 0
        for size, same in groupby(sorted(sequence, reverse=True)):
            n = len(list(same))
            rank = used.get(size, 0)
            rows.append((size, rank, rank + n * times - 1, n, first, offset))
            used[size] = rank + n * times
            offset += n * size
        first += times
    return rows


def _ranked(pieces: DataFrame) -> DataFrame:
    """``rank_in_length`` from 0 within each length; no length meets in one task.

    Rows of one length are ranked in blocks by a hash of their keys, and each
    block starts after the sizes of the blocks before it.
    """
    blocks = max(1, math.ceil(pieces.count() / RANK_BLOCK))
    pieces = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks)))
    before = W.partitionBy("length").orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    starts = pieces.groupBy("length", "_block").count().select(
        "length", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    inside = W.partitionBy("length", "_block").orderBy("doc_id", "piece", "ids_crc32")
    return (pieces.withColumn("_row", F.row_number().over(inside) - 1).join(starts, ["length", "_block"])
            .withColumn("rank_in_length", F.col("_start") + F.col("_row")).drop("_block", "_start", "_row"))


def pack(pieces: DataFrame, capacity: int = 1024, steps: int = SEARCH_STEPS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of 1 to ``capacity`` tokens.

    Every sequence is filled without gaps from offset 0.  ``pieces`` should be a
    written table, since it is read several times.  No rows give no rows.
    """
    spark = pieces.sparkSession
    counts = [0] * (capacity + 1)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each length up to capacity
        counts[row["length"]] = row["count"]
    plan = spark.createDataFrame(
        placement_plan(complete_bins(counts, capacity, steps)),
        "length long, first_rank long, last_rank long, in_each long, first_sequence long, first_offset long")
    step = F.col("rank_in_length") - F.col("first_rank")
    return (_ranked(pieces).join(F.broadcast(plan), "length")
            .where(F.col("rank_in_length").between(F.col("first_rank"), F.col("last_rank")))
            .select(*pieces.columns,
                    (F.col("first_sequence") + F.floor(step / F.col("in_each"))).cast("long").alias("sequence_id"),
                    (F.col("first_offset") + F.col("length") * (step % F.col("in_each"))).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Where each piece of each document goes: the columns of ``token_pieces`` and ``pack``."""
    return pack(cut_lineage(token_pieces(docs, tokenizer, end_id, capacity)), capacity)
