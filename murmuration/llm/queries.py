"""The text jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm import (
    captures,
    centroids,
    contamination,
    licenses,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality,
    ranked_search,
    toxicity,
)
from murmuration.sources.tables import read_table

# Ids that end a document in a packed sequence.
END_ID = 2


def byte_tokenizer() -> str:
    """The byte-level BPE file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: one in five, by its id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, base, "documents"), byte_tokenizer(), END_ID)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.judge_quality(read_table(spark, base, "documents"))


def license_notices(spark: SparkSession, base: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(read_table(spark, base, "documents"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document by a classifier that never saw the held-out ones."""
    docs = read_table(spark, base, "documents")
    model = toxicity.train(docs, read_table(spark, base, "labels"), ~held_out())
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Documents grouped by at least 80 percent common word pairs."""
    return near_duplicates.group_near_duplicates(read_table(spark, base, "documents"), words_each=2, threshold=0.8)


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_main_text(read_table(spark, base, "pages"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain passages of the benchmark, and where."""
    return contamination.find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page as written to web archives and read back through their index."""
    return captures.archive_and_read(read_table(spark, base, "pages"))


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings split into 16 clusters."""
    return centroids.cluster_vectors(read_table(spark, base, "embeddings"))


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, base, "documents"))
