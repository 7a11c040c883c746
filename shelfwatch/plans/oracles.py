"""Reference SQL for the queries, as DuckDB text over the four raw tables.

Each ``<query>.sql`` file beside this module states what one query returns,
written independently of the Spark code.  The shared staging and silver
definitions live in ``silver_layer.sql`` as a WITH list that each query
extends, so every statement is self-contained once assembled.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "silver_layer.sql"


def _files() -> dict[str, str]:
    folder = resources.files(__package__).joinpath("sql")
    return {f.name[:-4]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}


def oracle_queries() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    files = _files()
    prelude = files.pop(PRELUDE[:-4], "").rstrip().rstrip(",")
    out = {}
    for name, body in files.items():
        body = body.strip()
        if body.upper().startswith("WITH "):
            out[name] = prelude + ",\n" + body[5:]
        else:
            out[name] = prelude + "\n" + body
    return out
