"""Tables kept per arrival day and replaced some days at a time.

The rows of each day lie in folders of their own. A small commit file lists the
folders of every day together with notes on what has been applied. A change writes new
folders and then creates the next commit file, so readers see all of it or none, and a
stop at any moment loses nothing. Old folders stay until a retention policy removes
them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sinks import COMPRESSION, clustered_by, list_names, read_text, write_text_atomically

_FOLDER, _UNTIL = "__day", "__until"


class DayTable:
    """A table of ``schema`` whose day is the column ``partition_dt``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def state(self) -> tuple[int, dict]:
        """The number of commits, and the newest one's days and notes."""
        names = [n for n in list_names(self.spark, f"{self.root}/_commits") if n.endswith(".json")]
        if not names:
            return 0, {"days": {}, "notes": {}}
        return len(names), json.loads(read_text(self.spark, f"{self.root}/_commits/{names[-1]}"))

    def notes(self) -> dict:
        return self.state()[1]["notes"]

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """The rows of some days, or of all."""
        folders = self.state()[1]["days"]
        chosen = folders if days is None else set(days) & set(folders)
        paths = [p for d in sorted(chosen) for p in _paths(folders[d])]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, rows: DataFrame, days: Iterable[str], **notes) -> None:
        """Make ``rows`` the content of ``days`` (a day without rows ends up empty)
        and add to the notes, in one step."""
        written = self.write(rows)
        self.commit({d: list(written.get(d, {}).values()) for d in {*days, *written}}, **notes)

    def write(self, rows: DataFrame, until: str | None = None) -> dict[str, dict[str, str]]:
        """Write rows to new folders, which readers don't see before a commit names them.

        Returns the folders of each day by their value of the column ``until``, which isn't
        stored; rows without such a value share one folder.
        """
        version = f"{self.root}/versions/{uuid.uuid4().hex}"
        placed = rows.withColumn(_FOLDER, F.col("partition_dt")).withColumn(_UNTIL, F.col(until) if until else F.lit(None).cast("string"))
        (clustered_by(placed.drop(*[until] if until else []), _FOLDER, _UNTIL)
         .write.mode("errorifexists").option("compression", COMPRESSION)
         .partitionBy(_FOLDER, _UNTIL).parquet(version))
        days = [n for n in list_names(self.spark, version) if n.startswith(f"{_FOLDER}=")]
        return {d.split("=", 1)[1]: {n.split("=", 1)[1]: f"{version}/{d}/{n}"
                                     for n in list_names(self.spark, f"{version}/{d}")}
                for d in days}

    def commit(self, folders: dict[str, list[str]], **notes) -> None:
        """Make written folders the content of their days and add to the notes, in one step."""
        number, state = self.state()
        state = {"days": {d: p for d, p in {**state["days"], **folders}.items() if p},
                 "notes": {**state["notes"], **notes}}
        if not write_text_atomically(self.spark, f"{self.root}/_commits/{number:010d}.json",
                                     json.dumps(state)):
            raise RuntimeError(f"{self.root} was changed by another writer")


def _paths(folders: str | list[str]) -> list[str]:
    """Folders of a day; commits of earlier versions name a single one."""
    return [folders] if isinstance(folders, str) else folders
