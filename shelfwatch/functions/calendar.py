"""Calendar helpers: month buckets, ages and date text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(value: Column) -> Column:
    """First day of the month of a date, timestamp or ``yyyy-MM-dd`` text."""
    return F.trunc(value.cast("date"), "month")


def completed_years(born: Column, on: Column) -> Column:
    """Whole years from ``born`` to ``on``: the age on that day."""
    years = F.year(on) - F.year(born)
    before_birthday = ((F.month(on) < F.month(born))
                       | ((F.month(on) == F.month(born))
                          & (F.dayofmonth(on) < F.dayofmonth(born))))
    return years - F.when(before_birthday, 1).otherwise(0)


def date_text(value: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text, the form of the ``dt`` partitions."""
    return F.date_format(value, "yyyy-MM-dd")
