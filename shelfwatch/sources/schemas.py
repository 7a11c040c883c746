"""Explicit input schemas.

Producers send every leaf as text, so every leaf is read as a nullable
string and typed later by the staging step.  ``dt`` is declared a string so
that Spark never infers a date from partition folder names.
"""

from pyspark.sql import types as T

_S = T.StringType()

BOOK = T.StructType([
    T.StructField("book_title", _S),
    T.StructField("book_genre", _S),
    T.StructField("notes", _S),
])

ENVELOPE = T.StructType([
    T.StructField("event_id", _S),
    T.StructField("source_system", _S),
    T.StructField("schema_version", _S),
])

PAYLOAD = T.StructType([
    T.StructField("session_id", _S),
    T.StructField("child_id", _S),
    T.StructField("branch_id", _S),
    T.StructField("librarian_id", _S),
    T.StructField("client_id", _S),
    T.StructField("checked_in_at", _S),
    T.StructField("checked_out_at", _S),
    T.StructField("minutes_read", _S),
    T.StructField("auto_checkout", _S),
    T.StructField("parish", _S),
    T.StructField("date_of_birth", _S),
    T.StructField("books", T.ArrayType(BOOK)),
])

RAW_EVENTS = T.StructType([
    T.StructField("event_type", _S),
    T.StructField("envelope", ENVELOPE),
    T.StructField("payload", PAYLOAD),
    T.StructField("dt", _S),
])

CHILDREN = T.StructType([
    T.StructField("child_id", _S),
    T.StructField("parish", _S),
    T.StructField("date_of_birth", _S),
])

HONOREES = T.StructType([
    T.StructField("child_id", _S),
    T.StructField("score_month", _S),
])

BRANCHES = T.StructType([
    T.StructField("branch_id", _S),
    T.StructField("branch_name", _S),
    T.StructField("parish", _S),
    T.StructField("county", _S),
])

# Table name -> schema of the four raw inputs.
INPUT_SCHEMAS = {
    "bronze_checkouts_raw": RAW_EVENTS,
    "children_dim": CHILDREN,
    "monthly_honorees": HONOREES,
    "dim_branches": BRANCHES,
}
