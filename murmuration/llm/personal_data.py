"""Personal data in texts: known forms first, then what stands where they usually stand.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their
form.  They are the seeds.  The words around them are patterns, such as "call me on
_".  Patterns and the values that they hold make a graph: a pattern is trusted as far
as its values are known to be of one kind, and a value that looks like an identifier
is trusted as far as the patterns around it are.  A few rounds let found values teach
new patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
# A pattern's share of values of its kind, counting one unknown value more than there are; 0.75 takes three.
LEAST_PATTERN = 0.75
# How sure a value must be, given the patterns around it.
LEAST_VALUE = 0.9
# Values of no known form look like identifiers with this many digits, in up to so many characters.
LEAST_DIGITS, MOST_CHARACTERS = 5, 40

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").finditer
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}").finditer
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+").finditer
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
# One to six groups of digits, or one word with a digit.
_NUMBERED = re.compile(r"(?<!\S)(?:[0-9()./-]++(?: [0-9()./-]++){0,5}+(?!\S)|(?=[^\s0-9]*+[0-9])\S++)").finditer
_DIGITS = re.compile(r"[0-9]").findall
_SIGNS = ".,;:!?\"'<>[]{}|*#$%&="
# Characters on either side of a value in which its neighbouring words are looked for.
_AROUND = 80


def _luhn(digits: list[str]) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every value with a known form, by kind and place."""
    found, end, at = [], 0, 0
    for domain in _DOMAIN(text) if "@" in text else ():
        at = max(end, text.rfind("@", at, domain.start()) + 1, at)
        local = text[at:domain.start()]
        start = at + len(local.rstrip(_LOCAL))
        at = domain.start() + 1
        if start < domain.start():
            end = domain.end()
            found.append((0, start, end))
    for match in _IP(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.group().split(".")):
            found.append((1, *match.span()))
    for match in _CARD(text):
        if len(match.group()) < 40 and 16 <= len(digits := _DIGITS(match.group())) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    for match in _PHONE(text) if "+" in text else ():
        if 8 <= len(_DIGITS(match.group())) <= 15:
            found.append((3, *match.span()))
    return found


def _words(part: str) -> list[str]:
    return [re.sub("[0-9]+", "0", word.strip(_SIGNS).lower()) or word for word in part.split()]


def patterns_around(text: str, start: int, end: int) -> list[str]:
    """The value's neighbouring words: one or two before, one on each side, two after."""
    before, after = _words(text[max(0, start - _AROUND):start])[-2:], _words(text[end:end + _AROUND])[:2]
    found = [[before[-1], "_"]] if before else []
    if len(before) == 2:
        found.append([*before, "_"])
    if len(after) == 2:
        found.append(["_", *after])
    if before and after:
        found.append([before[-1], "_", after[0]])
    return [" ".join(pattern) for pattern in found]


def possible_identifiers(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Start and end of other values that look like identifiers."""
    pieces, at = [], 0
    for _, start, end in sorted(known, key=lambda span: span[1:]):
        if end > at:
            pieces += [text[at:start], "\n" * (end - max(at, start))]
            at = end
    found = []
    for match in _NUMBERED("".join([*pieces, text[at:]])):
        value = match.group()
        start, end = match.start() + len(value) - len(value.lstrip(_SIGNS)), match.end() - len(value) + len(value.rstrip(_SIGNS))
        if end - start <= MOST_CHARACTERS and len(_DIGITS(value)) >= LEAST_DIGITS:
            found.append((start, end))
    return found


def _scan(docs: DataFrame) -> DataFrame:
    """row, doc_id, known (kind, start, end) and seen (kind or null, value, start, end, patterns) of every document."""
    span = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
    known_type = pa.list_(pa.struct(span))
    seen_type = pa.list_(pa.struct([*span, ("value", pa.string()), ("patterns", pa.list_(pa.string()))]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            known, seen = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                spans = known_forms(text)
                known.append([{"kind": kind, "start": start, "end": end} for kind, start, end in spans])
                seen.append([{"kind": kind, "start": start, "end": end, "patterns": patterns_around(text, start, end),
                              "value": "".join(filter(str.isalnum, text[start:end].lower()))}
                             for kind, start, end in [*spans, *((None, *place) for place in possible_identifiers(text, spans))]])
            yield pa.record_batch([pa.array(range(row, row + len(known)), pa.int64()), batch.column("doc_id"),
                                   pa.array(known, known_type), pa.array(seen, seen_type)], names=["row", "doc_id", "known", "seen"])
            row += len(known)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return cut_lineage(docs.select("doc_id", "text").mapInArrow(
        scanned, f"row long, doc_id {kind}, known array<struct<kind: int, start: int, end: int>>, "
                 "seen array<struct<kind: int, start: int, end: int, value: string, patterns: array<string>>>"))


def identifiers_in_context(seen: DataFrame) -> DataFrame:
    """value and kind of the values without a known form (``kind`` is null) that trusted patterns surround.

    ``seen`` has one row per place: kind, value and its patterns.  Repeats of a value in
    the same words, as in copied texts, count once.
    """
    links = cut_lineage(seen.select("value", "kind", F.explode("patterns").alias("pattern"))
                        .groupBy("pattern", "value").agg(F.max("kind").alias("kind")))
    unknown, trusted = links.where("kind is null").drop("kind"), None
    for _ in range(ROUNDS):
        scored = links.withColumn("score", F.col("kind").isNotNull().cast("double"))
        if trusted is not None:
            scored = links.join(trusted.select("value", F.col("kind").alias("_kind"), F.col("score").alias("_score")), "value", "left").select(
                "pattern", F.coalesce("kind", "_kind").alias("kind"), F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.col("_score")).alias("score"))
        shares = scored.groupBy("pattern").agg(F.count("*").alias("values"), *(
            F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(name) for kind, name in enumerate(KINDS)))
        best = F.greatest(*KINDS)
        patterns = shares.select("pattern", (best / (F.col("values") + 1)).alias("share"), F.coalesce(
            *(F.when(F.col(name) == best, kind) for kind, name in enumerate(KINDS))).alias("kind")).where(F.col("share") >= LEAST_PATTERN)
        doubt = F.exp(F.sum(F.log(1 - F.col("share"))))
        trusted = cut_lineage(unknown.join(patterns, "pattern").groupBy("value", "kind").agg((1 - doubt).alias("score"))
                              .groupBy("value").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"), F.max("score").alias("score"))
                              .where(F.col("score") >= LEAST_VALUE))
    return trusted.select("value", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every row of ``docs``.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the values with a known form,
    and ``base_sha256`` is the hash of their spans.  ``spans`` has these and the values
    found by context, as kind:start:end in code points, by kind and place.  Null and
    empty texts have none.  Repeated rows are searched each for itself.
    """
    rows = _scan(docs)
    seen = rows.select("row", F.inline("seen"))
    more = seen.where("kind is null").drop("kind", "patterns").join(identifiers_in_context(seen), "value").groupBy("row").agg(
        F.collect_list(F.struct("kind", "start", "end")).alias("more"))
    names = F.array(*map(F.lit, KINDS))

    def count(kind: int, name: str):
        return F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{name}")

    def printed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    return rows.select("row", "doc_id", "known").join(more, "row", "left").select(
        "doc_id", *(count(kind, name) for kind, name in enumerate(KINDS)),
        F.sha2(printed(F.col("known")), 256).alias("base_sha256"),
        printed(F.array_sort(F.concat("known", F.coalesce("more", F.array().cast("array<struct<kind: int, start: int, end: int>>"))))).alias("spans"))
