"""Streaming maintenance of the session fact and its day-partitioned reports.

The raw table is read with the file stream source.  Each micro-batch is
merged into the stored, partitioned session fact (``merge_into_fact``);
because a session's stored row is the greatest row under the fact order,
the merge is idempotent and order-free, so late rows, repeated rows and a
batch replayed after a restart all leave the same table.  Reports that
depend only on one arrival day's sessions are then recomputed for exactly
the days the batch rewrote.  Raw-layer health uses Spark's own stateful
aggregation, whose state lives in the checkpoint.

All tables and checkpoints live below the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.windows import dedupe_latest
from ..plans import anomalies, build, reports, sessions as session_plans, staging
from ..session import apply_job_settings, run_folder
from ..sources.day_tables import DayTable
from ..sources.readers import read_inputs
from ..sources.schemas import RAW_EVENTS
from ..sources.sinks import is_folder

QUARANTINE_COLUMNS = ["event_id", "session_id", "partition_dt", "reason", "raw_value"]

FLAG_SCHEMA = ("partition_dt string, branch_id string, branch_name string, parish string, "
               "sessions_on_day bigint, top_child_id string, top_child_sessions bigint, "
               "top_child_pct double, notes string")

DAILY_SCHEMA = ("branch_name string, parish string, county string, total_sessions bigint, "
                "total_minutes_read bigint, avg_minutes_per_session double, "
                "unique_readers bigint, auto_checkout_sessions bigint, partition_dt string")


def raw_event_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw event table as a stream of files, in any order.

    All files that wait form one batch.  A batch rewrites the days it touches, so the same rows cost
    as much in many files as in one.
    The table may be a folder of files, flat or in ``dt=`` folders, or a single file;
    a single file is streamed from its folder through a file-name filter.
    """
    path = f"{source_dir.rstrip('/')}/bronze_checkouts_raw.parquet"
    reader = spark.readStream.schema(RAW_EVENTS)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", "bronze_checkouts_raw.parquet").parquet(source_dir)


def _run(spark: SparkSession, stream: DataFrame, on_batch, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_or_rejected(batch: DataFrame) -> DataFrame:
    """The winning check-out of each session and every rejected row, which has a ``reason``, so a
    batch is parsed once.  Each rejected row is a group of its own."""
    own_group = F.when(F.col("reason").isNotNull(), F.monotonically_increasing_id())
    rows = staging.staged_or_rejected(batch).withColumn("__rejected", own_group)
    latest = dedupe_latest(rows, ["session_id", "__rejected"], session_plans.latest_event_order())
    return latest.select(*build.FACT_COLUMNS, "reason", "raw_value")


def maintain_fact(spark: SparkSession, source_dir: str, root: str, after_merge=None) -> None:
    """Run the stream until all available raw rows are merged into the fact.

    The merge, its batch number and the days it rewrote are one commit.  A batch that
    is replayed after a stop is not merged again, but ``after_merge(days, batch_id)``
    runs for the same days as before.
    """
    apply_job_settings(spark)
    fact = build.fact_table(spark, root)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        notes = fact.notes()
        if notes.get("batch", -1) >= batch_id:
            touched = notes["touched"]
        else:
            rows = latest_or_rejected(batch).persist()
            try:
                rejected = rows.filter("reason is not null").select(*QUARANTINE_COLUMNS)
                rejected.write.mode("overwrite").parquet(f"{root}/quarantine/batch={batch_id}")
                incoming = rows.filter("reason is null").select(*build.FACT_COLUMNS)
                # Arrival days of one batch: a bounded list.
                days = {r[0] for r in incoming.select("partition_dt").distinct().collect()}
                touched = build.merge_into_fact(fact, incoming, days, batch=batch_id)
            finally:
                rows.unpersist()
        if after_merge is not None:
            after_merge(touched, batch_id)

    _run(spark, raw_event_stream(spark, source_dir), on_batch, f"{root}/_checkpoint")


def stream_fact_sessions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The session fact maintained from the raw event stream."""
    root = root or run_folder(spark, "stream_fact_sessions")
    maintain_fact(spark, source_dir, root)
    return build.fact_table(spark, root).read().select(*session_plans.FACT_SESSION_COLUMNS)


def stream_branch_daily(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Branch daily usage kept current: days a batch touched are recomputed
    from the merged fact, so a replaced session moves to its new day."""
    root = root or run_folder(spark, "stream_branch_daily")
    branches = read_inputs(spark, source_dir).branches
    table = DayTable(spark, f"{root}/branch_daily", DAILY_SCHEMA)

    def refresh(days: list[str], batch_id: int) -> None:
        fact = build.fact_table(spark, root).read(days)
        daily = reports.branch_daily_report(fact, branches)
        table.replace(daily.select(*[c.split(" ")[0] for c in DAILY_SCHEMA.split(", ")]), days)

    maintain_fact(spark, source_dir, root, refresh)
    return table.read().select("partition_dt", "branch_name", "parish", "county", "total_sessions",
                               "total_minutes_read", "avg_minutes_per_session", "unique_readers",
                               "auto_checkout_sessions")


def stream_concentration_flags(spark: SparkSession, source_dir: str,
                               root: str | None = None) -> DataFrame:
    """Concentration flags kept current from the stream.  For every touched
    day the flags are recomputed; the differences go to the batch's part of a change
    log as ``added`` or ``withdrawn`` rows, and the current flags replace that day's.
    A replayed batch whose flags are already in place changes nothing."""
    root = root or run_folder(spark, "stream_concentration_flags")
    branches = read_inputs(spark, source_dir).branches
    table = DayTable(spark, f"{root}/concentration_flags", FLAG_SCHEMA)
    cols = [c.split(" ")[0] for c in FLAG_SCHEMA.split(", ")]
    key = [*cols[:2], "top_child_id", "top_child_sessions"]

    def missing_in(rows: DataFrame, others: DataFrame, change: str) -> DataFrame:
        same = [rows[k].eqNullSafe(others[k]) for k in key]
        return rows.join(others, same, "left_anti").withColumn("change", F.lit(change))

    def refresh(days: list[str], batch_id: int) -> None:
        if table.notes().get("batch", -1) >= batch_id:
            return
        fact = build.fact_table(spark, root).read(days)
        daily = anomalies.branch_day_counts(fact, branches)
        current = anomalies.detect_concentration(fact, daily).select(*cols)
        before = table.read(days)
        (missing_in(current, before, "added").unionByName(missing_in(before, current, "withdrawn"))
         .write.mode("overwrite").parquet(f"{root}/concentration_changes/batch={batch_id}"))
        table.replace(current, days, batch=batch_id)

    maintain_fact(spark, source_dir, root, refresh)
    return table.read().select(*cols)


HEALTH_COLUMNS = ["partition_dt", "raw_events", "raw_checkout_events", "raw_checkin_events",
                  "missing_event_id", "missing_session_id", "missing_branch_id",
                  "missing_checked_in_at", "missing_checked_out_at", "missing_minutes_read"]


def stream_bronze_health(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Raw-layer daily health as a stateful streaming aggregate.

    Spark keeps the running counts per arrival day in its state store and
    checkpoints them with the offsets, so each delivered row is counted once
    even across restarts.  Each batch's updated days overwrite their rows in
    the stored table, which makes the sink idempotent too.
    """
    apply_job_settings(spark)
    root = root or run_folder(spark, "stream_bronze_health")
    schema = ", ".join(f"{c} bigint" for c in HEALTH_COLUMNS[1:]) + ", partition_dt string"
    table = DayTable(spark, f"{root}/bronze_health", schema)
    counts = reports.bronze_health_counts(raw_event_stream(spark, source_dir))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        # Arrival days of one batch: a bounded list.
        table.replace(rows, {r[0] for r in rows.select("partition_dt").collect()})
        rows.unpersist()

    query = (counts.writeStream.outputMode("update").foreachBatch(on_batch)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read().select(*HEALTH_COLUMNS)
