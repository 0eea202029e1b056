"""Readers for the input tables of a scraped social-media data set.

Each table is one Parquet dataset ``<base>/<name>.parquet``.  The readers pin the
session to UTC and select the documented columns, so a scan reads only what a
job asks for (Parquet column pruning and filter pushdown do the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmuration.session import ensure_utc

# Documented columns of each input table, in order.
COLUMNS = {
    "tweets_raw": [
        "tweet_id", "user_id", "created", "text", "retwc", "hashtag",
        "followers", "friends", "fetched_at",
    ],
    "export_lines": ["file_id", "line_no", "line"],
    "accounts": [
        "user_id", "handle", "display_name", "joined_at", "followers", "friends", "is_bot",
    ],
    "follow_edges": ["src", "dst", "observed_at"],
    "lexicon": ["word", "polarity", "multiplier", "kind"],
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table; raises if a documented column is missing."""
    ensure_utc(spark)
    df = spark.read.parquet(table_path(base, name))
    wanted = COLUMNS.get(name)
    if wanted is None:
        return df
    missing = [c for c in wanted if c not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.select(*wanted)


def tweets_raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tweets_raw")


def export_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "export_lines")


def accounts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "accounts")


def follow_edges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "follow_edges")


def lexicon(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lexicon")


def read_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table as a file stream.

    A table stored as a folder is streamed as it is; a table stored as one
    Parquet file is streamed from its folder, filtered to that file's name, since
    a file stream source watches folders.
    """
    ensure_utc(spark)
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if fs.getFileStatus(p).isDirectory():
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    wanted = COLUMNS.get(name)
    return stream.select(*wanted) if wanted else stream

