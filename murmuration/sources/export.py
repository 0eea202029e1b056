"""CSV export files of posts, stored as one row per line.

Each file's first line is the header ``created,text,retwc,hashtag,followers,friends``.
Fields are comma separated and may be wrapped in double quotes, inside which
commas are literal and a doubled quote stands for one quote.  Lines with more
than six fields (broken quoting) are dropped and counted; shorter lines are kept
with the missing fields null; counts that are not integers become null.

Parsing is a per-line expression (one regular expression splits fields), so it
runs in parallel over the line table with no shuffle; the per-file report is one
grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from murmuration.functions.text import clean_text

# Header line of an export file.
EXPORT_HEADER = "created,text,retwc,hashtag,followers,friends"
EXPORT_FIELDS = ["created", "text", "retwc", "hashtag", "followers", "friends"]
COUNT_FIELDS = ["retwc", "followers", "friends"]

# One field after its comma: a quoted run (doubled quotes inside) or anything up to the next comma.
# The quantifiers are possessive, so the JVM regex engine loops over long quoted texts instead of
# recursing once per character or doubled quote.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
_INTEGER = r"^-?[0-9]+\z"


def split_fields(line: Column) -> Column:
    """The unquoted fields of one CSV line."""
    # With a comma put in front, an empty first field is found like any other.
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)

    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        body = F.regexp_replace(f, r'^"|"\z', "")
        return F.when(quoted, F.replace(body, F.lit('""'), F.lit('"'))).otherwise(f)

    return F.transform(raw, unquote)


def _with_fields(lines: DataFrame) -> DataFrame:
    stripped = F.regexp_replace("line", r"\r\z", "")
    return lines.withColumn("_line", stripped).withColumn("_fields", split_fields(F.col("_line"))).withColumn(
        "_n", F.size("_fields")
    )


def _field(i: int) -> Column:
    return F.try_element_at(F.col("_fields"), F.lit(i + 1))


def _count_value(c: Column) -> Column:
    return F.when(c.rlike(_INTEGER), c.try_cast("long"))


def _typed(lines: DataFrame, *keys: str) -> DataFrame:
    """Typed post rows, with ``keys``, of the lines below the header that are not blank and have at most six fields."""
    data = _with_fields(lines).where((F.col("_line") != "") & (F.col("_n") <= len(EXPORT_FIELDS)))
    vals = {name: _field(i) for i, name in enumerate(EXPORT_FIELDS)}
    return data.select(
        *keys,
        F.when(vals["created"] != "", vals["created"]).alias("created"),
        F.when(vals["text"] != "", vals["text"]).alias("text"),
        _count_value(vals["retwc"]).alias("retwc"),
        F.when((vals["hashtag"] != "") & (vals["hashtag"] != "None"), vals["hashtag"]).alias("hashtag"),
        _count_value(vals["followers"]).alias("followers"),
        _count_value(vals["friends"]).alias("friends"),
    )


def parse_export_files(lines: DataFrame) -> DataFrame:
    """Typed post rows of every data line with at most six fields."""
    return _typed(lines.where(F.col("line_no") > 1), "file_id", "line_no")


def _without_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of every file; large files come in parts, and only the part at offset 0 has it."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        name, start = batch.column("name"), batch.column("start").to_numpy()
        new = np.ones(batch.num_rows, bool)
        new[1:] = pc.not_equal(name[1:], name[:-1]).to_numpy(zero_copy_only=False) | (start[1:] != start[:-1])
        new[0] = (name[0].as_py(), start[0]) != last
        last = name[-1].as_py(), start[-1]
        yield batch.select(["name", "line"]).filter(pa.array(~(new & (start == 0))))


def import_csv_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Typed posts with cleaned text of all CSV export files in ``folder``, named ``<file_id>.csv``.

    Only a line feed ends a line, also inside quotes; a carriage return before it is
    dropped, others belong to the text.  Equal rows are all kept.  A folder that
    doesn't exist raises an error with its name.  Large files are read in parts.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("name"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))
    rows = lines.mapInArrow(_without_headers, "name string, line string").withColumn(
        "file_id", F.regexp_extract("name", r"^(\d+)\.", 1).try_cast("long"))
    return _typed(rows, "file_id").select(
        "file_id", "created", "text", clean_text("text").alias("cleaned_text"), "retwc", "hashtag", "followers", "friends")


def export_load_report(lines: DataFrame) -> DataFrame:
    """Per file: lines read, header check, rows kept, lines dropped, short rows, blanks, bad counts."""
    f = _with_fields(lines)
    is_data = (F.col("line_no") > 1) & (F.col("_line") != "")
    kept = is_data & (F.col("_n") <= len(EXPORT_FIELDS))
    bad_number = F.lit(False)
    for i, name in enumerate(EXPORT_FIELDS):
        if name in COUNT_FIELDS:
            v = _field(i)
            bad_number = bad_number | F.coalesce((v != "") & ~v.rlike(_INTEGER), F.lit(False))
    return f.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(F.col("line_no") == 1, (F.col("_line") == EXPORT_HEADER).cast("int"))).alias("_h"),
        F.count_if(kept).alias("kept"),
        F.count_if(is_data & (F.col("_n") > len(EXPORT_FIELDS))).alias("too_many_fields"),
        F.count_if(kept & (F.col("_n") < len(EXPORT_FIELDS))).alias("short_rows"),
        F.count_if(F.col("_line") == "").alias("blank_lines"),
        F.count_if(kept & bad_number).alias("bad_numbers"),
    ).select(
        "file_id", "lines", F.coalesce(F.col("_h"), F.lit(0)).cast("int").alias("header_ok"),
        "kept", "too_many_fields", "short_rows", "blank_lines", "bad_numbers",
    )


def cleaning_preview(parsed: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` parsed rows by (file_id, line_no), before and after cleaning."""
    return parsed.orderBy("file_id", "line_no").limit(n).select(
        "file_id", "line_no", "text", clean_text("text").alias("cleaned_text")
    )
