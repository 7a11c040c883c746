"""The dependency chain from raw inputs to every derived table, built lazily.

``Pipeline`` holds the four inputs and exposes each derived table as a
property.  Nothing runs until an action; Catalyst sees the whole chain and
prunes what a given report does not need.  With a ``TableStore`` attached,
the silver and gold tables are read back from their published versions, so
reports run over stored tables and the raw events are not rescanned.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from ..session import ensure_checkpoint_dir
from ..sources.readers import Inputs
from ..sources.sinks import TableStore, clustered_by
from . import anomalies, books, scoring, sessions, staging

# (table name, layer, partition column) in dependency order.
PUBLISHED_TABLES = [
    ("fact_sessions", "silver", "partition_dt"),
    ("dim_books", "silver", None),
    ("fact_session_books", "silver", "partition_dt"),
    ("monthly_scores", "gold", "score_month"),
    ("monthly_rankings", "gold", "score_month"),
]


class Pipeline:
    """``replace`` builds the stored tables anew, each once; otherwise tables that the store
    already holds are read."""

    def __init__(self, inputs: Inputs, store: TableStore | None = None,
                 as_of: str = anomalies.DEFAULT_AS_OF, replace: bool = False):
        self.inputs = inputs
        self.store = store
        self.as_of = as_of
        self.replace = replace
        self.checkouts_stored = False

    def staged(self, *names: str, store: TableStore | None = None) -> Pipeline:
        """This pipeline with both staging views stored first, for runs that build several tables:
        the raw events are then parsed once for each view, however many tables follow.

        ``names`` are other steps to store for the run, as they are and not by day.  ``store``
        takes them where the pipeline stores no tables of its own."""
        store = store or self.store
        for name in names or ("checkouts", "checkout_events"):
            store.publish(getattr(self, name), "staging", name)
            self.__dict__[name] = store.read("staging", name)
            self.checkouts_stored |= name == "checkouts"
        return self

    def staged_for_tables(self, store: TableStore | None = None) -> Pipeline:
        """The same for runs that build the published tables alone, which read few fields of the
        events with books."""
        self.checkout_events = self.checkout_events.select(*books.EVENT_COLUMNS, "books")
        return self.staged(store=store)

    # staging
    @cached_property
    def checkouts(self) -> DataFrame:
        return staging.stage_checkouts(self.inputs.events)

    @cached_property
    def checkout_events(self) -> DataFrame:
        return staging.stage_checkout_events(self.inputs.events)

    @cached_property
    def quarantine(self) -> DataFrame:
        return staging.quarantine_invalid_events(self.inputs.events)

    @cached_property
    def latest_checkouts(self) -> DataFrame:
        """The winning check-out of each session, with the staging view's columns."""
        return sessions.latest_per_session(self.checkouts, self.checkouts_stored)

    def _stored(self, name: str, build, clustered: bool = False) -> DataFrame:
        if self.store is None:
            return build()
        layer = next(layer for n, layer, _ in PUBLISHED_TABLES if n == name)
        if self.replace or self.store.current(layer, name) is None:
            partition = next(p for n, _, p in PUBLISHED_TABLES if n == name)
            self.store.publish(build(), layer, name, partition, clustered)
        return self.store.read(layer, name)

    # silver
    @cached_property
    def sessions(self) -> DataFrame:
        return self._stored("fact_sessions", lambda: sessions.fact_sessions_from(self.checkouts,
                                                                                 self.checkouts_stored))

    @cached_property
    def books(self) -> DataFrame:
        return self._stored("dim_books", lambda: books.dim_books_from(self.checkout_events))

    @cached_property
    def bridge(self) -> DataFrame:
        def build() -> DataFrame:
            events = self.checkout_events.select(*books.EVENT_COLUMNS, "books")
            # Events are moved to their day whole, before each of their books becomes a row.
            return books.fact_session_books_from(clustered_by(events, "partition_dt") if self.store else events)

        return self._stored("fact_session_books", build, clustered=True)

    @cached_property
    def bridge_deduped(self) -> DataFrame:
        return books.fact_session_books_deduped_from(self.checkout_events)

    # gold
    @cached_property
    def metrics(self) -> DataFrame:
        return scoring.monthly_metrics_from(self.checkouts, self.inputs.children, self.bridge,
                                            self.books)

    @cached_property
    def scores(self) -> DataFrame:
        return self._stored("monthly_scores", lambda: scoring.monthly_scores_from(self.metrics))

    @cached_property
    def rankings(self) -> DataFrame:
        return self._stored("monthly_rankings",
                            lambda: scoring.monthly_rankings_from(self.scores,
                                                                  self.inputs.honorees))

    @cached_property
    def metrics_deduped(self) -> DataFrame:
        return scoring.monthly_metrics_of_latest(self.latest_checkouts, self.inputs.children,
                                                 self.bridge_deduped, self.books)

    @cached_property
    def scores_deduped(self) -> DataFrame:
        return scoring.monthly_scores_from(self.metrics_deduped)

    @cached_property
    def rankings_per_month(self) -> DataFrame:
        return scoring.monthly_rankings_per_month_from(self.scores, self.inputs.honorees)

    @cached_property
    def rankings_corrected(self) -> DataFrame:
        return scoring.monthly_rankings_per_month_from(self.scores_deduped, self.inputs.honorees)

    # reports
    @cached_property
    def daily(self) -> DataFrame:
        return anomalies.branch_day_counts(self.sessions, self.inputs.branches)

    @cached_property
    def daily_once(self) -> DataFrame:
        """``daily`` computed now, for reports that read it several times."""
        ensure_checkpoint_dir(self.inputs.events.sparkSession)
        return self.daily.checkpoint()

    @cached_property
    def anomalies(self) -> DataFrame:
        return anomalies.anomaly_report(self.sessions, self.inputs.branches, self.as_of)

    @cached_property
    def anomalies_calendar(self) -> DataFrame:
        return anomalies.anomaly_report(self.sessions, self.inputs.branches, self.as_of,
                                        calendar=True)

    def tables(self) -> dict[str, DataFrame]:
        """The tables the data assertions run over."""
        return {"fact_sessions": self.sessions, "dim_books": self.books,
                "fact_session_books": self.bridge, "monthly_scores": self.scores,
                "monthly_rankings": self.rankings, "anomaly_report": self.anomalies}
