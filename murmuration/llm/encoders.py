"""Tokenizers loaded once per Python worker.

A byte-level BPE file (``.json``) is encoded with a rank table built from its own
vocabulary, which gives the same ids several times faster.  Texts that hold one
of its special strings, and every other kind of ``.json`` file, go to the
tokenizers library itself; ``.model`` files go to sentencepiece.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

# The split pattern of byte-level BPE vocabularies: contractions, letters, digits, signs, white space.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies print each byte as one visible character; this maps it back."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Encoder:
    """``ids(text)`` and ``count(text)`` without begin, end or padding tokens."""

    def __init__(self, path: str):
        self.special: list[str] = []
        self.fast = None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.slow = lambda text: model.encode(text)
            return
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as source:
            spec = json.load(source)
        library = Tokenizer.from_file(path)
        library.no_truncation()
        library.no_padding()
        self.slow = lambda text: library.encode(text, add_special_tokens=False).ids
        self.special = [token["content"] for token in spec.get("added_tokens") or []]
        split = spec.get("pre_tokenizer") or {}
        if (spec["model"].get("type") == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                and not split.get("add_prefix_space") and not spec.get("normalizer")
                and not spec["model"].get("ignore_merges") and not spec["model"].get("dropout")):
            import tiktoken

            back = _byte_of_character()
            ranks = {bytes(back[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                     if token not in self.special}
            self.fast = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                          special_tokens={}).encode_ordinary

    @property
    def splits_words(self) -> bool:
        """Whether a text's ids are those of its space-led words one after the other."""
        return self.fast is not None

    def has_special(self, text: str) -> bool:
        return any(token in text for token in self.special)

    def ids(self, text: str) -> np.ndarray:
        if self.fast is None or self.has_special(text):
            return np.asarray(self.slow(text), dtype="<u4")
        return np.asarray(self.fast(text), dtype="<u4")

    def count(self, text: str) -> int:
        return len(self.slow(text) if self.fast is None or self.has_special(text) else self.fast(text))


@lru_cache(maxsize=4)
def encoder(path: str) -> Encoder:
    return Encoder(path)


_UNEVEN_SPACE = re.compile(r" \s|\0").search
_BEFORE_WORD = re.compile(r" (?=\S)").split


def space_led_words(text: str) -> list[str]:
    """Cut ``text`` before each space that a word follows.

    Byte-level vocabularies never join tokens across such a place, so the ids of
    the parts, one after the other, are the ids of the text.
    """
    if _UNEVEN_SPACE(text):
        first, *rest = _BEFORE_WORD(text)
        return [first, *(" " + word for word in rest)]
    return text.replace(" ", "\0 ").split("\0")
