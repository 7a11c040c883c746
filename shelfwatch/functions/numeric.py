"""Rounding and division rules used by every score and report."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(value: Column, places: int) -> Column:
    """``floor(x * 10^p + 0.5) / 10^p`` on doubles.

    This is the one rounding rule of the project: scores, baselines, ratios
    and percentages all use it, so the same input always prints the same
    figure whatever engine computes it.
    """
    scale = float(10 ** places)
    return F.floor(value.cast("double") * scale + 0.5) / scale


def safe_ratio(numerator: Column, denominator: Column, on_zero=None) -> Column:
    """Double division; a zero or NULL denominator gives ``on_zero``."""
    ratio = numerator.cast("double") / denominator.cast("double")
    fallback = F.lit(on_zero).cast("double")
    return F.when((denominator.isNull()) | (denominator == 0), fallback).otherwise(ratio)
