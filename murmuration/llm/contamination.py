"""Benchmark passages in training text, found with spaced seeds.

A spaced seed is a mask over consecutive words that ignores some of them, so that a
substituted word spoils only the seeds that look at it.  Every masked window of the
test items is hashed, and every masked window of each document is looked up.
Around a hit the two texts are compared word by word, and the overlap counts if
long enough and mostly equal.  Items shorter than a seed are looked up whole.

The test items are shared with the tasks in blocks of bounded size; a benchmark
larger than one block is searched block by block, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmuration.session import cut_lineage

# Word positions that each seed looks at.
MASKS = ((0, 1, 2, 4, 5, 7), (0, 1, 3, 4, 6, 8), (0, 2, 3, 5, 8, 9))
SPAN = 1 + max(max(mask) for mask in MASKS)
# Characters of test items that are shared with all tasks at once.
BLOCK_CHARACTERS = 20_000_000
# An overlap needs this many equal words (all of a shorter item's), and this share of equal words.
LEAST_WORDS = 13
LEAST_SHARE = 0.8

# ASCII signs and control characters separate words.
_LETTERS = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def benchmark_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_LETTERS).split()


def _seeds(words: np.ndarray, mask: tuple[int, ...], span: int = SPAN) -> np.ndarray:
    """A hash of each masked window; 0 where the mask meets a word that no test item has."""
    n = max(0, len(words) - span + 1)
    keys, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for at in mask:
        part = words[at:at + n]
        keys = (keys + part) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
        known &= part != 0
    return np.where(known, keys | np.uint64(1), np.uint64(0))


def longest_overlap(equal: np.ndarray) -> tuple[int, int, int]:
    """Start, end and equal words of the longest stretch with LEAST_SHARE equal words, without unequal ends."""
    percent = round(100 * LEAST_SHARE)
    # A stretch has the share if this sum is no lower at its end than at its start.
    total = np.concatenate([[0], np.cumsum(np.where(equal, 100 - percent, -percent))])
    highest = np.maximum.accumulate(total[::-1])[::-1]  # from each place on
    ends = np.searchsorted(-highest, -total, "right") - 1
    start = int((ends - np.arange(len(total))).argmax())
    inside = start + np.flatnonzero(equal[start:ends[start]])
    return (int(inside[0]), int(inside[-1]) + 1, len(inside)) if len(inside) else (start, start, 0)


class SeedIndex:
    """The seeds of test items given as (item, words)."""

    def __init__(self, items: list[tuple[object, list[bytes]]]):
        self.numbers = {word: i + 1 for i, word in enumerate(sorted({w for _, words in items for w in words}))}
        self.items = [(item, self.numbered(words)) for item, words in items]
        self.tables = []
        short = sorted({len(words) for _, words in self.items if 0 < len(words) < SPAN})
        for mask, span in [*((mask, SPAN) for mask in MASKS), *((tuple(range(n)), n) for n in short)]:
            seeds = [_seeds(words, mask, span) if len(words) == span or span == SPAN else np.empty(0, np.uint64) for _, words in self.items]
            keys = np.concatenate([np.empty(0, np.uint64), *seeds])
            item = np.repeat(np.arange(len(seeds)), [len(s) for s in seeds])
            at = np.concatenate([np.empty(0, np.int64), *(np.arange(len(s)) for s in seeds)])
            order = np.argsort(keys, kind="stable")
            marks = np.zeros(1 << 22, bool)
            marks[keys >> np.uint64(42)] = True
            self.tables.append((mask, span, keys[order], item[order], at[order], marks))

    def numbered(self, words: list[bytes]) -> np.ndarray:
        number = self.numbers.get
        return np.array([number(word, 0) for word in words], np.uint64)

    def overlaps(self, words: list[bytes]) -> Iterator[tuple[object, int, int, int]]:
        """(item, start, length, equal words) of every separate overlap with an item, the best ones first where they meet."""
        words, places = self.numbered(words), set()
        for mask, span, keys, item, at, marks in self.tables:
            seeds = _seeds(words, mask, span)
            for i in np.flatnonzero(marks[seeds >> np.uint64(42)] & (seeds != 0)):
                first, last = np.searchsorted(keys, seeds[i], "left"), np.searchsorted(keys, seeds[i], "right")
                places.update(zip(item[first:last].tolist(), (i - at[first:last]).tolist()))
        found = []
        for k, shift in places:
            test = self.items[k][1]
            low, high = max(0, shift), min(len(words), shift + len(test))
            start, end, equal = longest_overlap(words[low:high] == test[low - shift:high - shift])
            if equal >= min(LEAST_WORDS, len(test)):
                found.append((k, -equal, end - start, low + start))
        taken, last = np.zeros(len(words), bool), None
        for k, equal, length, start in sorted(found):
            if k != last:
                taken[:], last = False, k
            if not taken[start:start + length].any():
                taken[start:start + length] = True
                yield self.items[k][0], start, length, -equal


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per place where a document and a benchmark item overlap: doc_id, item_id, start, n_words, n_equal.

    Positions count words of letters, digits and non-ASCII characters.  Null and
    empty texts overlap with nothing.  Of short items every word must be equal; those of a
    few words also turn up by chance, which ``n_equal`` tells.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_CHARACTERS))
    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("item_id", benchmark.schema["item_id"].dataType),
        T.StructField("start", T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("n_equal", T.LongType())])

    def search(block: int) -> DataFrame:
        """The overlaps with one block of test items.  Of several blocks, each is done before the next is shared."""
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast((rows.column("item_id").to_pylist(), rows.column("text").to_pylist()))
        kind = rows.schema.field("item_id").type

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = SeedIndex([(item, benchmark_words(text)) for item, text in zip(*shared.value)])
            for batch in batches:
                hits = [(i, *hit) for i, text in enumerate(batch.column("text"))
                        for hit in index.overlaps(benchmark_words(text.as_py()))]
                row, item, start, length, equal = zip(*hits) if hits else ((),) * 5
                yield pa.record_batch([batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(item, kind),
                                       *(pa.array(x, pa.int64()) for x in (start, length, equal))], names=schema.names)

        overlaps = docs.select("doc_id", "text").mapInArrow(found, schema)
        if blocks > 1:
            overlaps = cut_lineage(overlaps)
            shared.destroy()
        return overlaps

    return reduce(DataFrame.unionByName, map(search, range(blocks)))
