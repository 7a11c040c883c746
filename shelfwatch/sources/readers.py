"""Readers for the four raw inputs.

Every reader applies an explicit schema, so no job depends on inference and
a producer adding a column cannot change a plan.  Column pruning and filters
reach the scan because nothing here collects or caches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import BRANCHES, CHILDREN, HONOREES, INPUT_SCHEMAS, RAW_EVENTS
from .sinks import list_names

# Largest file of JSON objects that is read whole.
WHOLE_FILE_BYTES = 4_000_000
# Stands for a missing value while reading, and never occurs as text.
_NO_VALUE = "\x00"


def scan_events(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Nested raw events, optionally laid out in ``dt=`` partition folders."""
    return spark.read.schema(RAW_EVENTS).format(fmt).load(path)


def scan_json_records(spark: SparkSession, path: str, schema: T.StructType,
                      whole_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """JSON objects from many small files, such as registrations.

    A file holds one object, on one line or several, or any number of objects on lines of their
    own.  Files of up to ``whole_bytes`` are read whole to tell which; larger ones are
    read by line.  All values come back as written; absent and null fields are NULL.  A
    damaged object fails the query.
    """
    size = F.col("_metadata.file_size")
    small = spark.read.text(path, wholetext=True).filter(size <= whole_bytes)
    large = spark.read.text(path).filter(size > whole_bytes)
    lines = F.filter(F.transform(F.split("value", "\n"), lambda x: F.btrim(x, F.lit(" \t\r"))), lambda x: x != "")
    own_lines = F.forall(lines, lambda x: x.startswith("{") & x.endswith("}"))
    records = small.select(F.explode(F.when(own_lines, lines).otherwise(F.array("value"))).alias("value"))
    text = records.unionByName(large.filter(F.btrim("value", F.lit(" \t\r")) != ""))
    return text.select(F.from_json("value", schema, {"mode": "FAILFAST"}).alias("record")).select("record.*")


def scan_csv_dimension(spark: SparkSession, path: str,
                       schema: T.StructType = BRANCHES) -> DataFrame:
    """A small dimension shipped as comma-separated text with a header, columns in any order.

    Quoted values may hold commas, line breaks and doubled quotes.  ``""`` is an empty text and
    nothing between two commas is NULL.
    """
    read = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"',
                          nullValue=_NO_VALUE, emptyValue="")
    return read.select(*[F.col(f.name).cast(f.dataType) for f in schema])


def scan_table(spark: SparkSession, path: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """Any columnar table with a declared schema."""
    return spark.read.schema(schema).format(fmt).load(path)


@dataclass(frozen=True)
class Inputs:
    """The four raw inputs of the programme."""

    events: DataFrame | None
    children: DataFrame
    honorees: DataFrame
    branches: DataFrame


def read_inputs(spark: SparkSession, source_dir: str) -> Inputs:
    """The four inputs below ``source_dir``.

    Each is a file or folder ``<table>.parquet``, or, for the side tables, ``<table>.json`` with JSON
    objects or ``<table>.csv`` with a header.
    """
    folder = source_dir.rstrip("/")
    present = set(list_names(spark, folder))

    def load(name: str) -> DataFrame:
        schema = INPUT_SCHEMAS[name]
        if f"{name}.parquet" not in present and f"{name}.json" in present:
            return scan_json_records(spark, f"{folder}/{name}.json", schema)
        if f"{name}.parquet" not in present and f"{name}.csv" in present:
            return scan_csv_dimension(spark, f"{folder}/{name}.csv", schema)
        return scan_table(spark, f"{folder}/{name}.parquet", schema)

    return Inputs(
        events=load("bronze_checkouts_raw"),
        children=load("children_dim"),
        honorees=load("monthly_honorees"),
        branches=load("dim_branches"),
    )


def read_side_tables(spark: SparkSession, source_dir: str) -> Inputs:
    """The side tables alone, from their JSON and CSV files."""
    folder = source_dir.rstrip("/")
    return Inputs(events=None,
                  children=scan_json_records(spark, f"{folder}/children_dim.json", CHILDREN),
                  honorees=scan_json_records(spark, f"{folder}/monthly_honorees.json", HONOREES),
                  branches=scan_csv_dimension(spark, f"{folder}/dim_branches.csv"))


__all__ = ["Inputs", "read_inputs", "read_side_tables", "scan_csv_dimension", "scan_events",
           "scan_json_records", "scan_table", "CHILDREN", "HONOREES"]
