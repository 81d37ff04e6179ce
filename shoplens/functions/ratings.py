"""Rating classes, model labels and star strings as column expressions.

Five stars is the "good" class, four is "soso" and one to three is "bad".
Model labels number the classes bad 0, soso 1, good 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.text import col_

CLASS_NAMES = ("bad", "soso", "good")
STARS = ("★", "★★", "★★★")


def rating_class(rating) -> Column:
    r = col_(rating)
    return (F.when(r == 5, F.lit("good"))
            .when(r == 4, F.lit("soso"))
            .when(r.between(1, 3), F.lit("bad")))


def rating_label(rating, scale: int = 5) -> Column:
    """Zero-based label; on a three-point scale it is simply ``rating - 1``."""
    r = col_(rating)
    if scale == 3:
        return F.when(r.between(1, 3), (r - 1).cast("int"))
    return (F.when(r == 5, F.lit(2))
            .when(r == 4, F.lit(1))
            .when(r.between(1, 3), F.lit(0)))


def star_display(rating) -> Column:
    """Three stars for 5, two for 4, one for anything else (null included)."""
    r = col_(rating)
    return F.when(r == 5, F.lit("★★★")).when(r == 4, F.lit("★★")).otherwise(F.lit("★"))


def label_name(label) -> Column:
    lab = col_(label)
    return F.element_at(F.array(*[F.lit(n) for n in CLASS_NAMES]), lab + 1)


def label_stars(label) -> Column:
    lab = col_(label)
    return F.element_at(F.array(*[F.lit(s) for s in STARS]), lab + 1)


def first_argmax(scores) -> Column:
    """0-based position of the first largest value of an array."""
    s = col_(scores)
    return (F.array_position(s, F.array_max(s)) - 1).cast("int")
