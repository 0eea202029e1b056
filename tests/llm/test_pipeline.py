"""The whole corpus pipeline over a small made-up corpus with planted faults."""

import random

import pytest

import corpus_pipeline
from murmuration.llm import captures, contamination

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "só", "be", "fi") for b in ("n", "rit", "sa", "vo", "pel", "dum", "go", "st")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i, 70 + i % 60) for i in range(300)}
    for i in range(300, 400):  # the insults are made up
        texts[i] = prose(i, 80).replace(" ka", " zlurpgrok ka", 4)
    texts |= {500: texts[0], 501: texts[1] + " end", 502: prose(9, 30) + " " + prose(5000, 40) + " " + prose(10, 30), 503: None, 504: "", 505: "$$$ ### " * 60}
    rows = [(i, text, "en", f"s{i % 2}", -1) for i, text in texts.items()]
    rows += [rows[5], (None, prose(777, 90), None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(300 <= i < 400)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(5000, 40)), (2, "karit"), (3, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_pipeline_drops_the_planted_faults_and_keeps_clean_documents(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    kept = [r.doc_id for r in packed.where("piece = 0").collect()]
    assert not {*range(300, 400), 500, 501, 502, 503, 504, 505} & set(kept)
    assert len(kept) == len(set(kept)) and None in kept
    assert len(set(kept) & set(range(300))) >= 295


def test_pipeline_over_empty_tables(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_leaks_of_short_items_and_repeated_passages_are_all_reported(spark, monkeypatch):
    passage = prose(1, 30)
    docs = spark.createDataFrame([(1, f"{prose(2, 20)} {passage} {prose(3, 15)} {passage}"), (2, f"so Two Short, words {prose(4, 9)}"), (3, "two short")], "doc_id long, text string")
    items = spark.createDataFrame([(1, passage), (2, "two short words"), (3, ""), (4, None)], "item_id long, text string")
    expected = [(1, 1, 20, 30, 30), (1, 1, 65, 30, 30), (2, 2, 1, 3, 3)]
    assert sorted(map(tuple, contamination.find_contamination(docs, items).collect())) == expected
    monkeypatch.setattr(contamination, "BLOCK_CHARACTERS", 50)  # several blocks of test items
    assert sorted(map(tuple, contamination.find_contamination(docs, items).collect())) == expected


def test_archive_folders_take_the_names_that_spark_uses():
    assert captures._file_system("dbfs:/shared/x")[1] == "/dbfs/shared/x"
    assert captures._file_system("file:///tmp/x")[1] == "/tmp/x"
    with pytest.raises(ValueError, match="wxyz://a/b"):
        captures._file_system("wxyz://a/b")
