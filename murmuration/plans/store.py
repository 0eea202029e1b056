"""Written intermediate tables.

Jobs share their expensive intermediates (current posts, the post feature
table) by writing them once as Parquet into the shared checkpoint folder and
reading them back.  This cuts lineage, lets a lost executor recompute from the
written files instead of from raw input, and lets several analyses read one
stored table.  A table's folder name carries a fingerprint of its inputs and of this
package's code, so a change of either gives a new folder.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterator
from functools import cache
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from murmuration.session import shared_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    _, q = _fs(spark, dst)
    return bool(fs.rename(p, q))


@cache
def code_fingerprint() -> str:
    """Hash of this package's source files."""
    def sources(folder) -> Iterator[bytes]:
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.is_dir() and entry.name != "llm":
                yield from sources(entry)
            elif entry.name.endswith(".py"):
                yield entry.name.encode() + entry.read_bytes()

    return hashlib.sha1(b"".join(sources(files("murmuration")))).hexdigest()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash of the code and of the paths with their sizes and modification times."""
    h = hashlib.sha1(code_fingerprint().encode())
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        h.update(path.encode())
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            status = fs.getFileStatus(p)
            h.update(f"{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}".encode())
    return h.hexdigest()[:16]


def stored(spark: SparkSession, name: str, inputs: list[str]) -> DataFrame | None:
    """The table that ``materialize`` has written to the shared folder, or None."""
    target = f"{shared_dir(spark)}/tables/{name}-{input_fingerprint(spark, inputs)}"
    return spark.read.parquet(target) if path_exists(spark, f"{target}/_SUCCESS") else None


def materialize(spark: SparkSession, name: str, inputs: list[str],
                build: Callable[[], DataFrame], root: str | None = None) -> DataFrame:
    """Write ``build()`` once under ``root`` (default: shared folder) and read it back.

    The table is written to a unique staging folder and then renamed into
    place, so readers never see a half-written table; if another writer got
    there first its copy is used.
    """
    base = (root or f"{shared_dir(spark)}/tables").rstrip("/")
    target = f"{base}/{name}-{input_fingerprint(spark, inputs)}"
    if not path_exists(spark, f"{target}/_SUCCESS"):
        staging = f"{base}/_staging-{name}-{uuid.uuid4().hex[:12]}"
        build().write.mode("errorifexists").parquet(staging)
        if not rename(spark, staging, target) and not path_exists(spark, f"{target}/_SUCCESS"):
            raise RuntimeError(f"could not publish {name} at {target}")
    return spark.read.parquet(target)


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and return the stored rows.

    Each version is a folder of its own.  Readers see the newest finished one, so a run
    that stops halfway leaves the one before it in place.
    """
    target = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """The newest finished version of the table at ``path``."""
    fs, pattern = _fs(spark, f"{path}/*/_SUCCESS")
    finished = sorted(status.getPath().getParent().toString() for status in fs.globStatus(pattern) or [])
    if not finished:
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.parquet(finished[-1])
