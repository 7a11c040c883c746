"""Readers and writers: explicit schemas, round trips and partition layout."""

import uuid

from shelfwatch.session import shared_dir
from shelfwatch.sources.readers import scan_csv_dimension, scan_events, scan_json_records
from shelfwatch.sources.schemas import BRANCHES, CHILDREN, RAW_EVENTS
from shelfwatch.sources.sinks import TableStore, list_names, write_partitioned


def _folder(spark, purpose):
    return f"{shared_dir(spark)}/tests/{purpose}/{uuid.uuid4().hex}"


def test_json_records_keep_text_leaves(spark, tmp_path):
    # Made-up registrations, one record per file, one pretty-printed.
    (tmp_path / "a.json").write_text('{"child_id": "c1", "parish": "North", "date_of_birth": "2015-01-02"}')
    (tmp_path / "b.json").write_text('{\n  "child_id": "c2",\n  "parish": null\n}')
    rows = scan_json_records(spark, str(tmp_path), CHILDREN).orderBy("child_id").collect()
    assert [tuple(r) for r in rows] == [("c1", "North", "2015-01-02"), ("c2", None, None)]


def test_csv_dimension_with_header(spark, tmp_path):
    # Made-up branch list.
    (tmp_path / "branches.csv").write_text("branch_id,branch_name,parish,county\nb1,Central,North,\n")
    rows = scan_csv_dimension(spark, str(tmp_path / "branches.csv"), BRANCHES).collect()
    assert [tuple(r) for r in rows] == [("b1", "Central", "North", None)]


def test_events_round_trip_by_day_keeps_rows_and_text_dt(spark, data_dir):
    raw = spark.read.schema(RAW_EVENTS).parquet(f"{data_dir}/sf0.001/bronze_checkouts_raw.parquet")
    path = _folder(spark, "events")
    write_partitioned(raw, path, "dt")
    back = scan_events(spark, path)
    assert dict(back.dtypes)["dt"] == "string"
    assert back.count() == raw.count()
    assert back.exceptAll(raw.select(*back.columns)).count() == 0
    days = {n for n in list_names(spark, path) if n.startswith("dt=")}
    assert len(days) == raw.select("dt").distinct().count()


def test_store_keeps_schema_and_versions(spark):
    store = TableStore(spark, _folder(spark, "store"))
    df = spark.createDataFrame([("2024-03-01", 1), ("2024-03-02", 2)], "partition_dt string, n int")
    first = store.publish(df, "silver", "t", "partition_dt")
    second = store.publish(df.filter("n = 2"), "silver", "t", "partition_dt")
    assert first.version != second.version
    back = store.read("silver", "t")
    assert dict(back.dtypes) == {"partition_dt": "string", "n": "int"}
    assert [tuple(r) for r in back.select("partition_dt", "n").collect()] == [("2024-03-02", 2)]
    assert store.unpublished_versions("silver", "t") == []
