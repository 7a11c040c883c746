"""Loading the side tables from the files in which the programme delivers them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.readers import Inputs
from ..sources.sinks import TableStore


def load_side_tables(inputs: Inputs, store: TableStore) -> DataFrame:
    """Replace the three stored side tables; one row for each record loaded, named by ``source``.

    A damaged file fails the load before its table is replaced.
    """
    loaded = None
    for name, table in (("children_dim", inputs.children), ("monthly_honorees", inputs.honorees),
                        ("dim_branches", inputs.branches)):
        store.publish(table, "bronze", name)
        rows = store.read("bronze", name).select(F.lit(name).alias("source"), "*")
        loaded = rows if loaded is None else loaded.unionByName(rows, allowMissingColumns=True)
    return loaded.select("source", "child_id", "parish", "date_of_birth", "score_month", "branch_id",
                         "branch_name", "county")
