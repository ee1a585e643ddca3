"""Column expressions over the words of a text, evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once.

    Arrays bound this way stay plain objects, of which slices are cheap.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def split_words(text: Column, separators: str) -> Column:
    """The stretches of a text between runs of separators; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), f"[{separators}]+"), "")
