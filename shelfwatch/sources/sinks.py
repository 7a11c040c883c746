"""Table sinks with atomic publication.

A table lives under ``<root>/<layer>/<name>/``.  Each write goes to a new
version folder; only when Spark has committed every file is a numbered
commit file added under ``_commits/``, created under a temporary name and
renamed into place.  Readers follow the highest commit, so they never see a
half-written table, a stopped run leaves earlier versions readable, and a
rerun publishes a new, equal version.  Nothing is ever deleted: superseded
versions stay until an operator's retention policy removes them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import UUID_PATTERN, dashed

# Ids are hexadecimal text, which Zstandard halves and Snappy leaves as long as it is.
COMPRESSION = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def write_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text``; False if another writer created it first."""
    jvm = spark.sparkContext._jvm
    fs, target = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(target):
        return False
    if fs.rename(tmp, target):
        return True
    if fs.exists(target):
        return False
    raise OSError(f"could not create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def write_table(df: DataFrame, path: str) -> None:
    """Write an unpartitioned Parquet table to a new folder."""
    df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)


def clustered_by(df: DataFrame, *by: str) -> DataFrame:
    """The same rows, those with equal ``by`` in few tasks.

    The REBALANCE hint clusters rows so each partition folder gets
    files from few tasks, while adaptive execution splits a heavy value (a
    day holding a third of the rows) over several tasks and merges tiny ones,
    so neither one huge file nor thousands of small ones are written.
    Ids that are UUIDs travel as 16 bytes instead of 36 characters; other ids stay text.
    """
    ids = [f.name for f in df.schema if f.name.endswith("_id") and f.name not in by
           and f.dataType == T.StringType()]
    packed = [c for c in df.columns if c not in ids]
    for c in ids:
        uuid = F.col(c).rlike(UUID_PATTERN)
        packed += [F.when(uuid, F.unhex(F.translate(c, "-", ""))).alias(f"__uuid_{c}"),
                   F.when(~uuid, F.col(c)).alias(f"__text_{c}")]
    moved = df.select(*packed).hint("rebalance", *by)
    digits = moved.withColumns({f"__uuid_{c}": F.lower(F.hex(f"__uuid_{c}")) for c in ids})
    return digits.select(*[F.coalesce(dashed(f"__uuid_{c}"), f"__text_{c}").alias(c) if c in ids else c
                           for c in df.columns])


def write_partitioned(df: DataFrame, path: str, by: str, clustered: bool = False) -> None:
    """Write a Parquet table partitioned by ``by`` to a new folder; ``clustered`` rows
    come from ``clustered_by`` and aren't moved again."""
    rows = df if clustered else clustered_by(df, by)
    rows.write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(by).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


@dataclass(frozen=True)
class Published:
    name: str
    layer: str
    version: str
    path: str
    rows: int


class TableStore:
    """Versioned Parquet tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _commits(self, layer: str, name: str) -> list[str]:
        return [n for n in list_names(self.spark, f"{self.table_dir(layer, name)}/_commits")
                if n.endswith(".json")]

    def current(self, layer: str, name: str) -> dict | None:
        """The newest commit of a table, or None before the first one."""
        commits = self._commits(layer, name)
        if not commits:
            return None
        text = read_text(self.spark, f"{self.table_dir(layer, name)}/_commits/{commits[-1]}")
        return json.loads(text)

    def publish(self, df: DataFrame, layer: str, name: str,
                partition_by: str | None = None, clustered: bool = False) -> Published:
        """Write ``df`` as a new version and make it the current one."""
        version = uuid.uuid4().hex
        path = f"{self.table_dir(layer, name)}/versions/{version}"
        if partition_by:
            write_partitioned(df, path, partition_by, clustered)
        else:
            write_table(df, path)
        written = self.spark.read.schema(df.schema).parquet(path)
        rows = written.count()
        commit = {"version": version, "path": path, "rows": rows,
                  "partition_by": partition_by, "schema": df.schema.json()}
        while True:
            number = len(self._commits(layer, name))
            target = f"{self.table_dir(layer, name)}/_commits/{number:010d}.json"
            if write_text_atomically(self.spark, target, json.dumps(commit)):
                break
        return Published(name, layer, version, path, rows)

    def read(self, layer: str, name: str, commit: dict | None = None) -> DataFrame:
        """The current version of a table, or that of an earlier commit, with its declared schema."""
        commit = commit or self.current(layer, name)
        if commit is None:
            raise FileNotFoundError(f"{layer}.{name} has never been published")
        if commit["version"] in self.discarded(layer, name):
            raise FileNotFoundError(f"version {commit['version']} of {layer}.{name} was given up")
        schema = T.StructType.fromJson(json.loads(commit["schema"]))
        return self.spark.read.schema(schema).parquet(commit["path"])

    def unpublished_versions(self, layer: str, name: str) -> list[str]:
        """Version folders no commit points to: output of stopped runs,
        which readers never see."""
        committed = set()
        for c in self._commits(layer, name):
            text = read_text(self.spark, f"{self.table_dir(layer, name)}/_commits/{c}")
            committed.add(json.loads(text)["version"])
        found = list_names(self.spark, f"{self.table_dir(layer, name)}/versions")
        return [v for v in found if v not in committed | self.discarded(layer, name)]

    def discarded(self, layer: str, name: str) -> set[str]:
        """Versions given up, which can't be read; their files may be removed."""
        return set(list_names(self.spark, f"{self.table_dir(layer, name)}/_discarded"))

    def discard(self, layer: str, name: str, versions: list[str]) -> None:
        """Record that versions are given up.  No file is deleted."""
        for version in sorted(set(versions) - self.discarded(layer, name)):
            write_text_atomically(self.spark, f"{self.table_dir(layer, name)}/_discarded/{version}", "")

    def keep_only_current(self, layer: str, name: str) -> None:
        """Give up all versions but the current one, those of stopped runs included."""
        kept = self.current(layer, name)["version"]
        found = list_names(self.spark, f"{self.table_dir(layer, name)}/versions")
        self.discard(layer, name, [v for v in found if v != kept])
