"""Lexicon sentiment of a post.

Words are maximal runs of Unicode letters and apostrophes, compared in lower
case.  A polar word scores its polarity, times the multiplier of an intensifier
directly before it, times the negation multiplier when a negation comes directly
before the word or before that intensifier, times 1.25 for each ``!`` that
follows the word before any other non-space character.  Each score is clamped to
[-1, 1] and the post scores the mean, or 0 without polar words.

The lexicon is a table ``(word, polarity, multiplier, kind)``: a curated word
list that doesn't grow with the posts.  It travels with the scoring function, which
looks up each distinct word of a batch of posts once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions.text import SPACE_CLASS, lowered

# Multiplier per following exclamation mark.
EXCLAMATION_BOOST = 1.25

# Spaces before an exclamation mark, a run of marks, and what lies between two words that keep their marks.
_SPACES_BEFORE_MARK = rf"[{SPACE_CLASS}]+!"
_MARKS = "!+"
_WORD_GAP = r"[^\p{L}'!]+"


def _mean_scores(texts: pa.Array, lexicon: dict[str, tuple[str, float | None]]) -> pa.Array:
    """Mean clamped score of the words of every lower-case text; 0 without polar words."""
    # Marks that belong to a word are moved next to it, and the next word away from them.
    marked = pc.replace_substring_regex(pc.replace_substring_regex(texts, _SPACES_BEFORE_MARK, "!"), _MARKS, r"\0 ")
    pieces = pc.split_pattern_regex(marked, _WORD_GAP)
    found = pieces.flatten().dictionary_encode()
    distinct = pc.utf8_rtrim(found.dictionary, "!")
    boost = EXCLAMATION_BOOST ** pc.subtract(pc.utf8_length(found.dictionary), pc.utf8_length(distinct)).to_numpy().astype(float)
    places = pc.fill_null(pc.index_in(distinct, pa.array(lexicon, pa.string())), len(lexicon)).to_numpy()
    entries = [*lexicon.values(), (None, None)]
    kind = {name: np.array([k == name for k, _ in entries], bool)[places] for name in ("polar", "intensifier", "negation")}
    value = np.array([np.nan if v is None else v for _, v in entries], float)[places]
    kind["polar"] &= np.array([v is not None for _, v in entries], bool)[places]

    rows, words = pc.list_parent_indices(pieces).to_numpy(), found.indices.to_numpy()
    kept = pc.not_equal(distinct, "").to_numpy(zero_copy_only=False)[words]
    rows, words = rows[kept], words[kept]
    at = np.flatnonzero(kind["polar"][words])

    def before(steps: int, name: str) -> tuple[np.ndarray, np.ndarray]:
        """Whether the word so many places before is of the kind, and its value."""
        there = np.maximum(at - steps, 0)
        return (at >= steps) & (rows[there] == rows[at]) & kind[name][words[there]], value[words[there]]

    (stressed, stress), (negated, negation), (far, far_negation) = before(1, "intensifier"), before(1, "negation"), before(2, "negation")
    raw = (value[words[at]] * np.where(stressed, stress, 1.0)
           * np.where(negated, negation, np.where(stressed & far, far_negation, 1.0)) * boost[words[at]])
    scores = np.fmax(-1.0, np.fmin(1.0, raw))
    n = np.bincount(rows[at], minlength=len(texts))
    return pa.array(np.bincount(rows[at], scores, len(texts)) / np.maximum(n, 1))


def with_sentiment(df: DataFrame, text_col: str, lexicon: DataFrame, out: str = "sentiment") -> DataFrame:
    """Add the sentiment of ``text_col`` to ``df``."""
    known = {r["word"]: (r["kind"], r["polarity"] if r["kind"] == "polar" else r["multiplier"])
             for r in lexicon.select("word", "polarity", "multiplier", "kind").collect()}

    def scores(texts: pa.Array) -> pa.Array:
        return _mean_scores(texts, known)

    return df.withColumn(out, F.arrow_udf(scores, "double")(lowered(text_col)))
