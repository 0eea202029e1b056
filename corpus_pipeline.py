"""Prepare a table of documents for training: filter, deduplicate, decontaminate, pack.

``run(spark, folder)`` applies the stages to the folder's ``documents``.  Each stage
reads what the one before it wrote, so a lost executor recomputes one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.llm import contamination, near_duplicates, packing, quality, toxicity
from murmuration.llm.queries import END_ID, byte_tokenizer, held_out
from murmuration.session import cut_lineage
from murmuration.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``rejected``; rows with a null id stay."""
    return docs.join(rejected.select(F.col("doc_id").alias("_rejected")).distinct(),
                     F.col("doc_id") == F.col("_rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity classifier predicts as toxic."""
    model = toxicity.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), ~held_out())
    return _without(docs, toxicity.score_toxicity(docs, model).where("predicted = 1"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the quality rules reject."""
    return _without(docs, quality.judge_quality(docs).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with 80 percent common five-word shingles, and one of repeated rows."""
    return _without(docs, near_duplicates.group_near_duplicates(docs).where("not kept")).dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that contain passages of the benchmark; fewer than ten words may be chance."""
    found = contamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("n_equal >= 10"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in training sequences of 1024 tokens."""
    return packing.pack_documents(docs, byte_tokenizer(), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the documents of ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
