"""Ranked search, centroid clustering and personal data against brute force, on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from murmuration.llm import centroids, personal_data, ranked_search

ODD = [None, "", " \n", "one", "One ONE one", "Ünï 日本語 Ä", "x\0y-z", "the " * 5000]


def rows_of(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=repr)


# Ranked search


def brute_ranking(docs, items, keep):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return Counter(term.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")))

    found = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    holding = Counter(word for _, c in found for word in c)
    ranked = []
    for item_id, text in items:
        scores = []
        for doc_id, c in found:
            m = 25 + 75 * sum(c.values()) * n_docs // max(1, n_terms)
            score = sum(uses * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[word] + 1))) * (10**9 * c[word] // (1000 * c[word] + 8 * m))
                        for word, uses in terms(text).items() if word in c)
            scores.append((-score, doc_id is None, doc_id))
        best = sorted(s for s in scores if s[0] < 0)[:keep]
        ranked += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1)]
    return sorted(ranked, key=repr)


@pytest.mark.parametrize("block", [7, 4096])
def test_search_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", block)
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(4000)]  # a few words are in nearly every text
    texts = [*ODD, *(" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(150))]
    docs = [(i, text) for i, text in enumerate([*texts, texts[20], texts[20]])] + [(None, texts[30]), (25, texts[25])]
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(12)] + [(50, None), (51, "unheardof"), (52, "the one日本語 日本語")]
    found = ranked_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "doc_id as score", "text as term").repartition(3),
        spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "item_id as bundle").repartition(2), keep=5)
    assert rows_of(found) == brute_ranking(docs, items, 5)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.where("false"), items).count() == 0
    assert ranked_search.rank_documents(docs, items.where("false")).count() == 0


# Centroid clustering


def brute_clusters(rows, clusters, rounds):
    kept = [(i, np.floor(64 * np.array(x, float)).astype(int)) for i, x in rows
            if x is not None and len(x) == 64 and None not in x and np.isfinite(np.array(x, float)).all()]
    kept.sort(key=lambda row: (hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), tuple(row[1])))
    points = np.array([x for _, x in kept])
    centres = points[:clusters].copy()
    for step in range(rounds + 1):
        distance = ((points[:, None] - centres) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if step < rounds:
            for k in set(nearest):
                centres[k] = points[nearest == k].sum(axis=0) // (nearest == k).sum()
    least = distance.min(axis=1)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted(((i, int(k), int(d), int(least[nearest == k].sum()), int(least.sum()), digests[k])
                   for (i, _), k, d in zip(kept, nearest, least)), key=repr)


def test_clusters_equal_comparing_every_centroid(spark):
    rng = np.random.default_rng(5)
    spots = rng.normal(size=(6, 64))
    rows = [(i, (spots[i % 6] + rng.normal(scale=0.1, size=64)).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # one very common vector
    rows += [(1, rows[1][1]), (2000, None), (2001, [0.5] * 63), (2002, [None] + [0.5] * 63), (2003, [float("nan")] * 64), (2004, [float("inf")] * 64), (2005, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "vec_id as cluster", "vec_id as place").repartition(4)
    assert rows_of(centroids.cluster_vectors(vectors)) == brute_clusters(rows, 16, 3)
    few = vectors.where("vec_id < 5")
    assert rows_of(centroids.cluster_vectors(few)) == brute_clusters([r for r in rows if r[0] < 5], 16, 3)
    assert centroids.cluster_vectors(vectors.where("false")).count() == 0


def test_curve_visits_neighbours_in_turn():
    for dims, bits in ((2, 4), (3, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        keys = centroids.hilbert_keys((cells - (1 << bits - 1)) * centroids._CELL, bits)
        along = cells[sorted(range(len(keys)), key=keys.__getitem__)]
        assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_boxes_rule_out_only_centroids_that_are_never_nearest():
    rng = np.random.default_rng(6)
    fewer = 0
    for _ in range(200):
        centres, points = rng.integers(-40, 40, (8, 5)), rng.integers(-40, 40, 5) + rng.integers(-6, 7, (30, 5))
        chosen = centroids.box_candidates(points.min(axis=0), points.max(axis=0), centres)
        assert set(((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)) <= set(chosen)
        fewer += len(chosen) < 8
    assert fewer > 150


# Personal data.  All names, numbers and addresses are made up for the tests.


def forms(text):
    """The known forms by their plain patterns."""
    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m.group().split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m.group() if c.isdigit()][::-1]
        if 16 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0:
            found.append((2, *m.span()))
    return found + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m.group()) <= 15]


def test_known_forms_equal_their_patterns():
    rng = random.Random(2)
    for letters, longest in (("ab1@@..%_+ -(2é", 24), ("1234567890 -.", 40), ("12.5+()- ", 30)):
        for _ in range(20_000):
            text = "".join(rng.choices(letters, k=rng.randint(0, longest)))
            assert personal_data.known_forms(text) == forms(text), text


@pytest.fixture(scope="module")
def notes():
    taught = [f"Please call me on +1 ({200 + i}) 555-{1000 + i} before noon" for i in range(6)]
    return [*taught, "Please call me on 555-12345 before noon", "It cost 123456 in all", "mail a.b@c.example, 4111 1111 1111 1111 or 10.0.0.1", "Ref 555-12345", *ODD]


def test_context_finds_identifiers_without_a_known_form(spark, notes):
    docs = spark.createDataFrame(list(enumerate(notes)), "doc_id long, text string").selectExpr("*", "doc_id as row", "text as value").repartition(3)
    rows = {row["doc_id"]: row for row in personal_data.find_personal_data(docs).collect()}
    assert len(rows) == len(notes)
    for doc_id, text in enumerate(notes):
        base = forms(text or "")
        printed = ",".join(f"{personal_data.KINDS[kind]}:{start}:{end}" for kind, start, end in base)
        row = rows[doc_id]
        assert row["base_sha256"] == hashlib.sha256(printed.encode()).hexdigest()
        assert [row[f"n_{name}"] for name in personal_data.KINDS] == [sum(kind == k for k, _, _ in base) for kind in range(4)]
        more = {6: "phone:18:27", 9: "phone:4:13"}  # the second is found since it is the same number
        assert row["spans"] == more.get(doc_id, printed)
    assert personal_data.find_personal_data(docs.where("false")).count() == 0


def test_copies_of_one_text_teach_no_pattern(spark, notes):
    copies = [(i, notes[0]) for i in range(20)] + [(99, notes[6])]
    found = personal_data.find_personal_data(spark.createDataFrame(copies, "doc_id long, text string"))
    assert found.where("doc_id = 99").first()["spans"] == ""


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a@", "1.", "+1 ", "1 x"])
def test_very_long_texts_take_time_in_proportion(unit):
    text = unit * 200_000
    personal_data.possible_identifiers(text, personal_data.known_forms(text))
