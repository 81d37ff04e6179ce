"""Date column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import col_

# Three-letter weekday names, Monday first.
WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")


def weekday_name(day) -> Column:
    """The true weekday of a date as MON..SUN (independent of locale)."""
    # weekday(): 0 = Monday ... 6 = Sunday
    return F.element_at(F.array(*[F.lit(w) for w in WEEKDAYS]), F.weekday(col_(day)) + 1)


def parse_day(text) -> Column:
    """``yyyy-MM-dd`` text → date; anything else → null."""
    return F.try_to_date(col_(text), "yyyy-MM-dd")


def day_range(spark: SparkSession, as_of: str, start: int, end: int) -> DataFrame:
    """Dates ``start`` to ``end - 1`` days before ``as_of``, as ``yyyy-MM-dd`` text."""
    return (spark.range(start, end)
                 .select(F.date_format(F.date_sub(F.lit(as_of).cast("date"), F.col("id").cast("int")),
                                       "yyyy-MM-dd").alias("day")))


def days_between(spark: SparkSession, first: str, last: str) -> DataFrame:
    """All dates from ``first`` to ``last``, both included, as ``yyyy-MM-dd`` text."""
    days = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    return spark.range(1).where(F.lit(first).cast("date") <= F.lit(last).cast("date")).select(
        F.explode(days).alias("day")).select(F.date_format("day", "yyyy-MM-dd").alias("day"))
