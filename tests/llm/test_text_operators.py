"""Operators on texts against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from murmuration.llm import (captures, contamination, licenses, main_text, near_duplicates, packing, preferences, quality,
                             toxicity)
from murmuration.llm.encoders import encoder
from murmuration.llm.queries import byte_tokenizer

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "só") for b in ("n", "rit", "sa", "vo", "pel", "dum")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


ODD = [None, "", "  \n\t ", "one", "a  b\n \n c   ", "x\0y <|endoftext|> z", "Ünï ſ K İ 日本語 👍🏽", "the " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    texts = [*ODD, base, base, base.replace("karit", "kasa", 1), base + " end", *(prose(i, 30 + 7 * i) for i in range(2, 40)), prose(99, 6000)]
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 2}", -1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score long").repartition(3).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_packing_places_every_token_once(docs, texts):
    rows = packing.pack_documents(docs, byte_tokenizer(), 2, 1024).toPandas()
    ids = {i: len(encoder(byte_tokenizer()).slow(t)) + 1 for i, t in texts.items()}
    assert rows.groupby("doc_id")["length"].sum().to_dict() == ids
    assert (rows[rows.piece > 0]["length"] == 1024).all()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 1024


def fewest_bins(items: tuple[int, ...], capacity: int) -> int:
    """By trying every place for every item."""
    best = len(items)

    def place(i: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + items[i] <= capacity:
                bins[k] += items[i]
                place(i + 1, bins)
                bins[k] -= items[i]
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best


def test_bin_completion_reaches_the_optimum_on_small_cases():
    rng = random.Random(3)
    for _ in range(60):
        items = tuple(sorted((rng.randint(1, 20) for _ in range(8)), reverse=True))
        counts = [items.count(size) for size in range(21)]
        assert sum(n for _, n in packing.complete_bins(counts, 20)) == fewest_bins(items, 20)


def test_text_statistics_equal_a_direct_count(docs, texts):
    for r in quality.text_statistics(docs).collect():
        text = texts[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r["n_words"], r["n_dup_lines"], r["n_repeat_words"]) == (len(words), len(lines) - len(set(lines)), len(repeated))


def test_quality_rejects_outliers_of_a_group(spark):
    rows = [(i, prose(i, 80), "en", "s") for i in range(300)] + [(1000, prose(5, 80).upper().replace(" ", "###! "), "en", "s")]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not kept.pop(1000) and all(kept.values())


def test_quality_judges_small_sources_and_rare_languages(spark):
    groups = [("en", "large")] * 300 + [("en", "small")] * 5 + [("xx", "rare")] * 5
    bad = [(1000 + i, prose(i, 80).replace(" ", "###! "), lang, source) for i, (lang, source) in enumerate([("en", "small"), ("xx", "rare"), (None, None)])]
    rows = [(i, prose(i, 80), *group) for i, group in enumerate(groups)] + bad
    schema = "doc_id long, text string, lang string, source string"
    for table in (rows, rows[200:]):  # with and without a group of its own size
        found = quality.judge_quality(spark.createDataFrame(table, schema)).collect()
        assert {r["doc_id"] for r in found if not r["kept"]} == {1000, 1001, 1002}
        assert all(r["distance"] is not None for r in found)


def test_license_phrases_and_notices(spark):
    rows = [(0, "Some text.\n\nReleased under the MIT License. mit\nlicense"), (1, None), (2, "mit licenses; no license"),
            (3, "x\n\nRedistribution and use in source and binary forms, with or without modification,\nare permitted provided "
                "that the following conditions are met:"), (4, "GNU General Public License")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[0]["n_base"], found[0]["first_word"], found[0]["last_word"], found[0]["labels"]) == (2, 5, 7, "mit")
    assert [found[i]["labels"] for i in range(1, 5)] == ["", "", "bsd", "gpl"]
    assert found[3]["base_labels"] == "" and found[1]["n_words"] == 0


def test_license_threshold_holds_for_short_notices(spark):
    docs = spark.createDataFrame([(0, "All rights held.")], "doc_id long, text string")
    for threshold, labels in ((0.5, "proprietary"), (0.9, "")):
        assert licenses.scan_licenses(docs, threshold, [("proprietary", "all rights reserved")]).first()["labels"] == labels


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(4)
    rows = [(i, prose(i, 40) + (f" {rng.choice(['blockhead', 'blockheads'])} " if i % 4 == 0 else " ") + prose(i + 5000, 40), int(i % 4 == 0))
            for i in range(800)]  # an insult made up for the test
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.drop("text"), F.col("doc_id") < 500)
    found = toxicity.score_toxicity(table, model).join(table, "doc_id").where("doc_id >= 500")
    assert found.where("predicted = toxic").count() >= 290


def test_near_duplicate_groups_equal_all_pairs(docs, texts):
    sets = {i: set(near_duplicates.shingle_set(t, 2).tolist()) for i, t in texts.items()}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    found = near_duplicates.group_near_duplicates(docs, 2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_contamination_tolerates_substitutions(spark):
    item = prose(7, 40)
    changed = item.split()
    changed[9] = changed[25] = "other"
    rows = [(0, f"{prose(8, 50)} {' '.join(changed)} {prose(9, 50)}"), (1, prose(10, 200)), (2, None), (3, item.upper())]
    found = contamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"),
                                             spark.createDataFrame([(5, item), (6, None)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["start"], r["n_equal"]) for r in found} == {(0, 5, 50, 38), (3, 5, 0, 40)}


def test_contamination_finds_a_short_item_with_any_word_replaced(spark):
    item = prose(12, 15)
    copies = [[*item.split()[:k], "other", *item.split()[k + 1:]] for k in range(15)]
    docs = spark.createDataFrame([(k, f"x y {' '.join(words)} z") for k, words in enumerate(copies)], "doc_id long, text string")
    found = contamination.find_contamination(docs, spark.createDataFrame([(5, item)], "item_id long, text string")).collect()
    assert {r["doc_id"]: r["n_equal"] for r in found} == dict.fromkeys(range(15), 14)


def test_longest_overlap_equals_every_stretch_tried():
    rng = random.Random(6)
    for _ in range(300):
        equal = np.array([rng.random() < 0.7 for _ in range(rng.randint(0, 25))], bool)
        spans = [(i, j) for i in range(len(equal) + 1) for j in range(i, len(equal) + 1) if 5 * equal[i:j].sum() >= 4 * (j - i)]
        first = max(spans, key=lambda s: (s[1] - s[0], -s[0]))
        start, end, n_equal = contamination.longest_overlap(equal)
        assert n_equal == equal[start:end].sum() == equal[slice(*first)].sum()


def test_preference_pairs_share_their_first_turns(spark):
    rows = [(1, s, t, r, x) for s, last in (("chosen", "yes"), ("rejected", "no"))  # turns made up for the test
            for t, r, x in ((0, "user", "hi"), (1, "assistant", last))] + [(None, "chosen", 0, "user", "lost")]
    pair, = preferences.format_preferences(spark.createDataFrame(rows, "pair_id long, side string, turn long, role string, text string")).collect()
    assert pair["prompt"] == "<|im_start|>user\nhi<|im_end|>\n"
    assert [x["text"] for x in pair["chosen"] if x["trained"]] == ["yes<|im_end|>\n"]
    assert [x["text"] for x in pair["rejected"] if x["trained"]] == ["no<|im_end|>\n"]


def test_main_text_leaves_out_the_frame_of_a_page():
    page = ("<title>t</title><nav><a href=/>Home</a></nav><div class=ad>Buy now and save a lot of money today.</div><article><h1>A &amp; B</h1>"
            "<p>First  part<br>goes on.<p>See <a href=x>this</a>.<script>no()</script></article><div id=comments>I disagree with it.</div><footer>c")
    assert main_text.main_text(page) == "A & B First part goes on. See this."
    assert main_text.main_text(None) == main_text.main_text("<") .strip("<") == ""


@pytest.mark.parametrize("before", [
    "<svg-icon name=a></svg-icon>", "<video-player>", "<button-group>", "<button class=menu>", "<object data=x>", "<select>",
    "<button><button>Close</button>", "<svg><svg><text>no</text></svg><text>no</text></svg>"])
def test_main_text_reads_on_after_elements_that_are_not_closed(before):
    assert main_text.main_text(f"<article>{before}<p>First part goes on for a while.</p><p>Then it ends.</p></article>") == (
        "First part goes on for a while. Then it ends.")


def test_main_text_finds_the_article_in_a_page_with_a_sidebar():
    article = "<article class='post category-social'><p>First part goes on for a while.</p></article>"
    for wrapper in ("div class='site-content has-sidebar'", "div class='content sidebar-right'", "div class=nav-open", "form id=page"):
        assert main_text.main_text(f"<{wrapper}>{article}</div>") == "First part goes on for a while."
    for wrapper in ("aside", "div class=sidebar", "div id=comments", "div class='ad top'", "div class=related-posts"):
        assert main_text.main_text(f"<main><p>The text of this page.</p></main><{wrapper}>{article}") == "The text of this page."


def test_main_text_keeps_the_short_lines_of_an_article():
    page = "<nav><a>Home</a></nav><article><p>First part goes on for a while.</p><p><a>Read the full report on this</a></p><p>It ends here.</p></article>"
    assert main_text.main_text(page) == "First part goes on for a while. Read the full report on this It ends here."


def test_main_text_tells_text_from_links_without_any_marks():
    """Pages of plain div elements: only word counts and link shares tell menu, text and footer apart."""
    for seed in range(60):
        rng = random.Random(seed)
        menu = [f"<a href=/{i}>{prose(seed + i, rng.randint(1, 3))}</a>" for i in range(rng.randint(3, 8))]
        text = [prose(100 * seed + i, rng.randint(12, 90)) for i in range(rng.randint(2, 7))]
        footer = [f"<a href=/f{i}>{prose(seed - i, 2)}</a>" for i in range(rng.randint(2, 5))]
        page = "".join(f"<div>{part}</div>" for part in [*menu, *text, *footer])
        assert main_text.main_text(page) == " ".join(text), seed


def test_archives_give_back_every_page(spark):
    long = "<p>" + prose(11, 60)
    rows = [(3, "http://a.b.example/x y", long), (1, "http://a.b.example/x y", long), (2, None, long), (4, "u", ""), (5, "u", None), (6, "v", "ü")]
    found = {r["page_id"]: r for r in captures.archive_and_read(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (found[page_id]["payload_bytes"], found[page_id]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
