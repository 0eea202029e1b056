"""Column functions over post text.

Texts are cleaned by Spark's built-in regular expressions.  A whole Arrow batch of cleaned
texts is split and counted at once.  Character classes are written out because ``\\w`` and
``\\s`` are ASCII-only in both while posts mix scripts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unicode word character: letters, numbers, underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
# Unicode whitespace, the set a whitespace split uses (no-break space included).
SPACE_CLASS = r"\s\p{Z}\x0B\x1C-\x1F\x85"
# A whitespace-separated token.
TOKEN = rf"[^{SPACE_CLASS}]+"
# What lies between two tokens, and between two terms.
TOKEN_GAP = rf"[{SPACE_CLASS}]+"
TERM_GAP = r"[^\p{L}\p{N}_]+"
# Characters of the shortest term.
TERM_LENGTH = 2

# The five deletions of clean_text, in the order they apply.
_BYTES_PREFIX = r"^b['\"]"
_TRAILING_QUOTE = r"['\"]\z"
_BYTE_ESCAPE = r"\\x[0-9a-fA-F]{2}"
_UNICODE_ESCAPE = r"\\u[0-9a-fA-F]{4}"
_REPOST_HEADER = rf"^RT @{WORD_CHAR}+:"

_LINK = rf"http[^{SPACE_CLASS}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unwrapped(text) -> Column:
    """``text`` without the printed bytes wrapper and escapes."""
    t = F.coalesce(_col(text), F.lit(""))
    for pattern in (_BYTES_PREFIX, _TRAILING_QUOTE, _BYTE_ESCAPE, _UNICODE_ESCAPE):
        t = F.regexp_replace(t, pattern, "")
    return t


def clean_text(text) -> Column:
    """Strip the printed bytes wrapper, escapes and a leading repost header.

    Escapes are deleted, not decoded; nothing is trimmed or lower-cased, and
    null text becomes the empty string.
    """
    return F.regexp_replace(_unwrapped(text), _REPOST_HEADER, "")


def is_repost(text) -> Column:
    """Whether ``clean_text`` removes a repost header from ``text``."""
    return _unwrapped(text).rlike(_REPOST_HEADER)


def repeats(texts: pa.Array, gap: str = TERM_GAP, shortest: int = TERM_LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Distinct words of every text: row, word number, count; and the words by number.

    Words are what lies between matches of ``gap``, if it has ``shortest`` characters or more.
    """
    words = pc.split_pattern_regex(texts, gap)
    found = words.flatten().dictionary_encode()
    size = max(len(found.dictionary), 1)
    rows, numbers = pc.list_parent_indices(words).to_numpy().astype(np.int64), found.indices.to_numpy()
    kept = pc.greater_equal(pc.utf8_length(found.dictionary), shortest).to_numpy(zero_copy_only=False)[numbers]
    keys, n = np.unique(rows[kept] * size + numbers[kept], return_counts=True)
    return keys // size, keys % size, n, found.dictionary


def _entropies(texts: pa.Array) -> pa.Array:
    """Shannon entropy in bits of every text's tokens; 0 for a text without tokens."""
    rows, _, n, _ = repeats(texts, TOKEN_GAP, 1)
    order = np.lexsort((n, rows))  # a text's sum is the same in every batch
    rows, n = rows[order], n[order]
    share = n / np.bincount(rows, n, len(texts))[rows]
    return pa.array(np.bincount(rows, -share * np.log(share), len(texts)) / np.log(2.0) + 0.0)


def with_word_entropy(df: DataFrame, text_col: str, out: str = "entropy") -> DataFrame:
    """Add the Shannon entropy in bits of the whitespace tokens of ``text_col``.

    Tokens of a whole batch of texts are numbered and counted at once.
    """
    def entropies(texts: pa.Array) -> pa.Array:
        return _entropies(texts)

    return df.withColumn(out, F.arrow_udf(entropies, "double")(F.col(text_col)))


def text_length(text) -> Column:
    """Number of Unicode code points."""
    return F.length(_col(text)).cast("int")


def _count(text, pattern: str) -> Column:
    """Matches of ``pattern`` in ``text``, counted for a whole batch of texts at once."""
    def matches(texts: pa.Array) -> pa.Array:
        return pc.fill_null(pc.count_substring_regex(texts, pattern), 0).cast(pa.int32())

    return F.arrow_udf(matches, "int")(_col(text))


def word_count(text) -> Column:
    return _count(text, TOKEN)


def hashtag_count(text) -> Column:
    return _count(text, rf"#{WORD_CHAR}+")


def hashtags(text) -> Column:
    """The hashtags that ``hashtag_count`` counts, lower-cased and without ``#``."""
    return F.transform(F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(rf"#({WORD_CHAR}+)"), 1), F.lower)


def mention_count(text) -> Column:
    return _count(text, rf"@{WORD_CHAR}+")


def url_count(text) -> Column:
    return _count(text, _LINK)


def without_links(text) -> Column:
    """``text`` without the links that ``url_count`` counts."""
    return F.regexp_replace(_col(text), _LINK, "")


def question_count(text) -> Column:
    return _count(text, r"\?")


def exclamation_count(text) -> Column:
    return _count(text, "!")


def lowered(text) -> Column:
    """``text`` in lower case, in which ``repeats`` finds the TF-IDF terms; empty for null."""
    return F.lower(F.coalesce(_col(text), F.lit("")))


def term_array(text) -> Column:
    """Lower-cased runs of two or more word characters (TF-IDF terms)."""
    return F.regexp_extract_all(lowered(text), F.lit(rf"{WORD_CHAR}{{{TERM_LENGTH},}}"), 0)
