"""Nightly build, rebuild after a stop, incremental upsert and the award replay."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.windows import dedupe_latest
from ..sources.readers import Inputs
from ..sources.day_tables import DayTable
from ..sources.sinks import TableStore, publish_view
from . import anomalies, reports, scoring, sessions as session_plans, staging
from .pipeline import PUBLISHED_TABLES, Pipeline

LOG = logging.getLogger(__name__)

# The pipeline's property that builds each published table.
BUILT_BY = {"fact_sessions": "sessions", "dim_books": "books", "fact_session_books": "bridge",
            "monthly_scores": "scores", "monthly_rankings": "rankings"}


def nightly_build(spark: SparkSession, inputs: Inputs, store: TableStore,
                  as_of: str = anomalies.DEFAULT_AS_OF) -> DataFrame:
    """Build and publish the five silver and gold tables in dependency order.

    Every table is written as a new version and committed only when complete,
    so a failed run leaves the previous tables readable and a rerun on the
    same input publishes equal tables.  Reports are published as views over
    the stored tables.  Returns one row per table with its row count.
    """
    return publish_tables(Pipeline(inputs, store, as_of, replace=True).staged_for_tables())


def publish_tables(built: Pipeline) -> DataFrame:
    """Build the stored tables of a replacing pipeline, and the report views over them."""
    inputs, store, as_of = built.inputs, built.store, built.as_of
    spark = store.spark
    results = []
    for name, layer, _ in PUBLISHED_TABLES:
        getattr(built, BUILT_BY[name])
        results.append((name, layer, store.current(layer, name)["rows"]))
    stored = Pipeline(inputs, store, as_of)
    for name, view in [("fact_sessions", stored.sessions), ("dim_books", stored.books),
                       ("fact_session_books", stored.bridge),
                       ("fct_monthly_scores", stored.scores),
                       ("fct_monthly_rankings", stored.rankings),
                       ("rpt_branch_daily",
                        reports.branch_daily_report(stored.sessions, inputs.branches)),
                       ("rpt_anomaly_detection",
                        anomalies.anomaly_report(stored.sessions, inputs.branches, as_of, lazy=True)),
                       ("rpt_bronze_health_daily", reports.bronze_health_daily(inputs.events)),
                       ("rpt_silver_health_daily",
                        reports.silver_health_daily(inputs.events, stored.sessions,
                                                    stored.bridge))]:
        publish_view(view, name)
    return spark.createDataFrame(results, "table_name string, layer string, row_count bigint")


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``rows_before, rows_after, rows_added, rows_removed`` of two tables as collections of rows.

    Rows are equal when their JSON texts are; their digests are counted, repeats included, so no
    row is compared with another.
    """
    signed = None
    for table, sign in ((before, -1), (after, 1)):
        digest = F.unhex(F.md5(F.to_json(F.struct(*before.columns))))
        rows = table.select(digest.alias("row"), F.lit(sign).alias("sign"))
        signed = rows if signed is None else signed.unionByName(rows)
    counts = signed.groupBy("row").agg(F.count_if(F.col("sign") < 0).alias("before"),
                                       F.count_if(F.col("sign") > 0).alias("after"))
    more = F.col("after") - F.col("before")
    sums = {"rows_before": F.col("before"), "rows_after": F.col("after"),
            "rows_added": F.greatest(more, F.lit(0)), "rows_removed": F.greatest(-more, F.lit(0))}
    return counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(n) for n, c in sums.items()])


def nightly_changes(spark: SparkSession, inputs: Inputs, store: TableStore,
                    day: str | None = None) -> DataFrame:
    """How the arrivals of ``day`` (default: the newest) change each stored table.

    The build without that day comes first, then the build with it replaces its tables.  The
    rank in a month is left out, since one new reader moves everybody below.
    """
    day = day or inputs.events.agg(F.max("dt")).first()[0] or ""
    states = []
    after = Pipeline(replace(inputs, events=inputs.events.filter(F.col("dt") <= day)), store,
                     replace=True).staged_for_tables()
    before = Pipeline(replace(inputs, events=inputs.events.filter(F.col("dt") < day)), store, replace=True)
    # Staging works row by row, so the events of both builds are parsed and stored once.
    earlier = F.col("partition_dt") < day
    before.checkouts, before.checkout_events = after.checkouts.filter(earlier), after.checkout_events.filter(earlier)
    before.checkouts_stored = True
    for built in (before, after):
        publish_tables(built)
        states.append({name: store.current(layer, name) for name, layer, _ in PUBLISHED_TABLES})
    changes = None
    for name, layer, _ in PUBLISHED_TABLES:
        before, after = (store.read(layer, name, s[name]).drop("parish_rank") for s in states)
        found = row_changes(before, after).select(F.lit(name).alias("table_name"), "*")
        changes = found if changes is None else changes.unionByName(found)
    return changes


def stale_versions(store: TableStore) -> dict[str, list[str]]:
    """Version folders left by stopped runs, per table; readers never see them."""
    return {name: store.unpublished_versions(layer, name) for name, layer, _ in PUBLISHED_TABLES}


def rebuild_after_stop(spark: SparkSession, inputs: Inputs, store: TableStore) -> DataFrame:
    """Rerun the nightly build over a store a stopped run may have left behind.

    Partial output of the stopped run sits in version folders no commit
    points to; they are detected and recorded as discarded, so they are never
    published, and the fresh run commits complete versions of all five tables.
    """
    stale = stale_versions(store)
    for name, layer, _ in PUBLISHED_TABLES:
        if stale[name]:
            LOG.warning("%s: discarding %d unpublished version(s) from a stopped run: %s",
                        name, len(stale[name]), ", ".join(stale[name]))
            store.discard(layer, name, stale[name])
    return nightly_build(spark, inputs, store)


# The stored fact keeps the winning event id, which later days need to
# break ties; the job's result drops it.
FACT_SCHEMA = ("session_id string, child_id string, branch_id string, librarian_id string, "
               "checked_in_at timestamp_ntz, checked_out_at timestamp_ntz, minutes_read int, "
               "is_auto_checkout boolean, client_id string, source_system string, "
               "schema_version string, event_id string, partition_dt string")
FACT_COLUMNS = [c.split(" ")[0] for c in FACT_SCHEMA.split(", ")]


def fact_table(spark: SparkSession, table_dir: str) -> DayTable:
    return DayTable(spark, f"{table_dir}/fact", FACT_SCHEMA)


def upsert_fact_sessions(spark: SparkSession, events: DataFrame, table_dir: str) -> DataFrame:
    """Merge arrival days' check-outs into a stored session fact by session id.

    Every day not yet applied is applied by itself, in ascending order, also one that
    lands after later days.  A merge and the record that its day is applied are one commit, so
    a stopped run resumes after the last day it finished.  Unparseable rows go to the
    ``quarantine`` table of their arrival day.

    The rows of all pending days are written once, those that a later day replaces in folders of
    their own.  Merging a day adds its folders and drops those that it replaces, so no row is
    written again however many days follow.
    """
    fact = fact_table(spark, table_dir)
    applied = set(fact.notes().get("applied_days", []))
    # Arrival days: one per calendar day, a bounded list for the driver.
    days = [r[0] for r in events.select("dt").distinct().orderBy("dt").collect()]
    pending = [d for d in days if d not in applied]
    if pending:
        new_events = events.filter(F.col("dt").isin(pending))
        rejected = staging.quarantine_invalid_events(new_events)
        DayTable(spark, f"{table_dir}/quarantine", rejected.schema.simpleString()[7:-1]).replace(rejected, pending)
        arrivals = dedupe_latest(staging.stage_checkouts(new_events), ["partition_dt", "session_id"],
                                 session_plans.latest_event_order()).select(*FACT_COLUMNS)
        held = days_holding(fact, arrivals)
        folders = fact.write(with_replacement_day(fact.read(held), arrivals), "replaced_on")
        shown = {d: folders.get(d, {}) for d in held}
        for day in pending:
            applied.add(day)
            shown[day] = {**shown.get(day, {}), **folders.get(day, {})}
            for of_day in shown.values():
                of_day.pop(day, None)
            fact.commit({d: list(f.values()) for d, f in shown.items()}, applied_days=sorted(applied))
    return fact.read().select(*session_plans.FACT_SESSION_COLUMNS)


def days_holding(fact: DayTable, incoming: DataFrame) -> set[str]:
    """The stored days that hold a session of the incoming rows; only session ids are read."""
    if not fact.state()[1]["days"]:
        return set()
    stored = fact.read().select("session_id", "partition_dt")
    keys = incoming.select(F.col("session_id").alias("__key"))
    held = stored.join(keys, stored.session_id.eqNullSafe(keys.__key), "left_semi")
    # Partitions are arrival days: a bounded list.
    return {r[0] for r in held.select("partition_dt").distinct().collect()}


def with_replacement_day(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Every row that the fact holds at some time, with the arriving day that replaces it (``replaced_on``).

    The stored rows come first, then the arriving days one after another; a row enters
    the fact when it beats its session's best row so far.
    """
    rows = (stored.select(*FACT_COLUMNS, F.lit(False).alias("__arrives"))
            .unionByName(arrivals.select(*FACT_COLUMNS, F.lit(True).alias("__arrives"))))
    in_turn = Window.partitionBy("session_id").orderBy("__arrives", "partition_dt")
    order = F.struct("checked_out_at", "event_id", "partition_dt")
    best = F.max(order).over(in_turn.rowsBetween(Window.unboundedPreceding, -1))
    entered = rows.withColumn("__best", best).filter(F.col("__best").isNull() | (order > F.col("__best")))
    return entered.withColumn("replaced_on", F.lead("partition_dt").over(in_turn)).select(*FACT_COLUMNS, "replaced_on")


def merge_into_fact(fact: DayTable, incoming: DataFrame, days: set[str], **notes) -> list[str]:
    """Merge session rows, one per session, that arrived on ``days``; returns the days rewritten:
    those and the days that hold rows of the same sessions."""
    held = days_holding(fact, incoming)
    touched = sorted(days | held)
    stored = fact.read(touched)
    merged = incoming
    if fact.state()[1]["days"].keys() & set(touched):
        merged = dedupe_latest(stored.unionByName(incoming), "session_id",
                               [*session_plans.latest_event_order(), F.col("partition_dt").desc()])
    fact.replace(merged, touched, touched=touched, **notes)
    return touched


def backfill_order():
    return [F.col("total_score").desc_nulls_last(), F.col("child_id").asc_nulls_last(),
            F.col("date_of_birth").asc_nulls_last()]


def honoree_backfill(spark: SparkSession, scores: DataFrame, honorees: DataFrame,
                     work_dir: str) -> DataFrame:
    """Replay the award cycle month by month.

    Month m depends on the awards chosen in months m-3 .. m-1, so months run
    in order; each month is one distributed job over that month's partition
    of the bracketed scores, and the chosen awards are written back to the
    award history (a stored table, which also cuts the lineage).
    """
    rows_dir = f"{work_dir}/bracketed"
    (scoring.bracketed(scores)
     .select("parish", "age_bracket", "score_month", "child_id", "date_of_birth", "total_score")
     .hint("rebalance", "score_month").write.mode("errorifexists").partitionBy("score_month")
     .parquet(rows_dir))
    rows = spark.read.parquet(rows_dir)
    # Score months: one per calendar month, a bounded list for the driver.
    months = [r[0] for r in rows.select("score_month").distinct().orderBy("score_month").collect()]
    awards_dir = f"{work_dir}/awards"
    scoring.award_history(honorees).write.mode("errorifexists").parquet(f"{awards_dir}/seed")
    for month in months:
        awards = spark.read.parquet(awards_dir + "/*")
        lo = F.add_months(F.lit(month), -scoring.COOLDOWN_TO_MONTHS)
        hi = F.add_months(F.lit(month), -scoring.COOLDOWN_FROM_MONTHS)
        blocked = awards.filter(F.col("award_month").between(lo, hi)).select("child_id")
        month_rows = rows.filter(F.col("score_month") == F.lit(month))
        eligible = month_rows.join(blocked.distinct(), "child_id", "left_anti")
        chosen = dedupe_latest(eligible, ["parish", "age_bracket"], backfill_order())
        (chosen.select("parish", "age_bracket", "score_month", "child_id", "total_score")
         .write.mode("errorifexists").parquet(f"{work_dir}/chosen/m={month.isoformat()}"))
        (spark.read.parquet(f"{work_dir}/chosen/m={month.isoformat()}")
         .select("child_id", F.col("score_month").alias("award_month"))
         .write.mode("errorifexists").parquet(f"{awards_dir}/m={month.isoformat()}"))
    schema = "parish string, age_bracket string, score_month date, child_id string, total_score double"
    if not months:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{work_dir}/chosen/m={m.isoformat()}"
                                              for m in months])
