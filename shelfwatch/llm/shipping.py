"""Makes this library importable in Spark's Python workers."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parents[1]


@lru_cache(maxsize=8)
def _ship(application: str) -> None:
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='library-')}/{_PACKAGE.name}", "zip", _PACKAGE.parent, _PACKAGE.name)
    SparkSession.getActiveSession().sparkContext.addPyFile(archive)


def ship_library(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per application."""
    _ship(spark.sparkContext.applicationId)
